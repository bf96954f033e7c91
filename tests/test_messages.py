"""Tests for message decoding and enrichment. All payloads, including malformed ones, are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from plyflow import schemas
from plyflow.operators import games, stats
from plyflow.operators.archive import key_records_by_game
from plyflow.operators.captures import pick_featured_game
from plyflow.operators.enrich import extract_rows
from plyflow.operators.messages import (
    decode_headers,
    decode_messages,
    stamp_ingest_time,
)
from plyflow.operators.report import build_game_report
from tests.support import (
    BASE_TIME,
    feed,
    make_df,
    make_header,
    make_move,
    collect_sorted_rows,
)

EXAMPLE_MESSAGES = [
    make_move("a7a6", 50, 50),
    make_move("a2a3", 49, 50),
    make_header("Gm01", "ana", "bo"),
    {"fen": "f", "wc": 180, "bc": 180},
    make_move("e2e4", 180, 180),
    make_move("e7e5", 179, 177),
    make_move("d1h5", 111, 176),
    make_header("Gm01", status="resign", winner="white"),
    make_header("ab02", "bo", "cy", wc=60, bc=60),
    make_move("d2d4", 62, 60),
    make_header("ab02", "bo", "cy"),
    make_move("d2d4", 62, 60),
    make_move(None, 62, 63),
    make_header("ab02", status="draw"),
    {"id": "ab02x", "fen": "f", "lm": "h2h4"},
    make_move("c2c4", 30, game_id="other"),
]


def messages(spark, payloads):
    return make_df(spark, schemas.MESSAGES, feed(payloads))


def test_example_messages_produce_expected_report(spark):
    log_df = extract_rows(messages(spark, EXAMPLE_MESSAGES))
    assert collect_sorted_rows(
        log_df, "seq", "game_id", "player", "last_move", "color", "status"
    ) == [
        (0, None, None, "a7a6", "black", None),
        (1, None, None, "a2a3", "white", None),
        (2, "Gm01", None, None, None, "started"),
        (4, "Gm01", "ana", "e2e4", "white", None),
        (5, "Gm01", "bo", "e7e5", "black", None),
        (6, "Gm01", "ana", "d1h5", "white", None),
        (7, "Gm01", None, None, None, "resign"),
        (8, "ab02", None, None, None, "started"),
        (9, "ab02", "bo", "d2d4", "white", None),
        (10, "ab02", None, None, None, "started"),
        (11, "ab02", "bo", "d2d4", "white", None),
        (12, "ab02", "cy", None, "black", None),
        (13, "ab02", None, None, None, "draw"),
        (14, "ab02x", None, None, None, None),
        (15, "ab02x", None, "c2c4", "white", None),
    ]
    assert collect_sorted_rows(stats.player_stats(log_df)) == [
        ("ana", 1, 2, 145.5, 178.0, 0),
        ("bo", 2, 3, 101.0, 99.0, 0),
        ("cy", 1, 0, 62.0, 63.0, 0),
    ]
    assert collect_sorted_rows(games.count_player_wins(log_df)) == [
        ("ana", 1, 1, 0),
        ("bo", 2, 0, 1),
        ("cy", 1, 0, 0),
    ]
    assert collect_sorted_rows(build_game_report(log_df, stats.game_stats(log_df))) == [
        ("Gm01", "ana", "bo", 3, "resign", "⚪ ana", "01:13"),
        ("ab02", "bo", "cy", 2, "draw", "—", "00:00"),
    ]


def test_example_messages_produce_expected_archive_keys(spark):
    archive_keys = collect_sorted_rows(
        key_records_by_game(messages(spark, EXAMPLE_MESSAGES)),
        "position.seq",
        "game_id",
    )
    assert archive_keys == [
        (2, "Gm01"),
        (7, "Gm01"),
        (8, "ab02"),
        (10, "ab02"),
        (13, "ab02"),
        (14, "ab02x"),
        (15, "other"),
    ]


def classify_message_reference(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(message, dict):
        return "malformed"
    return (
        "header"
        if "id" in message
        else "move" if {"fen", "lm"} <= set(message) else "other"
    )


def assert_kinds_match_reference(spark, payloads):
    kinds = [
        kind
        for _, kind in collect_sorted_rows(
            decode_messages(messages(spark, payloads)), "seq", "kind"
        )
    ]
    assert list(zip(payloads, kinds, strict=True)) == [
        (payload, classify_message_reference(payload)) for payload in payloads
    ]


def test_payload_must_be_single_strict_json_object(spark):
    suffixes = [
        "",
        " \r\n",
        " x",
        ",",
        "}",
        "]",
        "] ",
        "{}",
        ",{}",
        ",null]",
        "]}",
        ',"a":1',
        "//",
        "\x00",
    ]
    malformed = [
        "{'id':1}",
        "{id:1}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":1,}',
        '{"id":"\t"}',
        '﻿{"id":1}',
        None,
    ]
    duplicate_keys = ['{"id":1,"id":2}', '{"fen":{"a":1,"a":2},"lm":[[]]}']
    assert_kinds_match_reference(
        spark,
        [
            *(f'{{"id":null}}{suffix}' for suffix in suffixes),
            *malformed,
            *duplicate_keys,
        ],
    )


JSON_FRAGMENTS = st.sampled_from(
    [
        "{",
        "}",
        "[",
        "]",
        ",",
        " ",
        '"',
        '"id":',
        '"fen":1,"lm":',
        "null",
        "{}",
        '{"id":[]}',
    ]
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(JSON_FRAGMENTS, max_size=6).map("".join), min_size=100, max_size=150
    )
)
def test_message_kinds_match_strict_parser(spark, fragments):
    assert_kinds_match_reference(
        spark, fragments + [f"{{{fragment}}}" for fragment in fragments]
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    players = {
        "white": {"user": {"name": 5}, "rating": 1900},
        "black": {"user": {"name": "é\n"}, "rating": "1"},
    }
    payload = {
        "id": 7,
        "status": "mate",
        "winner": "white",
        "players": players,
        "wc": "13",
        "bc": True,
    }
    columns = (
        "id",
        "status",
        "winner",
        "white_player",
        "white_rating",
        "black_player",
        "black_rating",
        "wc",
        "bc",
    )
    decoded = collect_sorted_rows(decode_messages(messages(spark, [payload])), *columns)
    assert decoded == [(None, None, "white", None, 1900, "é\n", None, 13.0, None)]


def test_decodes_headers_with_escaped_or_duplicate_keys(spark):
    payloads = ['{"\\u0069d":"a"}', '{"id":"x","id":"b"}', '{"d":{"id":"c"}}']
    assert collect_sorted_rows(decode_headers(messages(spark, payloads)), "id") == [
        ("a",),
        ("b",),
    ]


def test_featured_game_comes_from_first_channel_with_game_id_key(spark):
    cases = {
        '{"z":{},"y":"gameId","m":{"gameId":"M"},"a":{"gameId":"A"}}': "M",
        '{"m":{"gameId":null},"a":{"gameId":"A"}}': None,
        '{"m":{"gameId":"old"},"a":{"gameId":"A"},"m":{"gameId":"new"}}': "new",
        json.dumps({f"c{n}": {"gameId": f"g{n}"} for n in range(99, 0, -1)}): "g99",
    }
    snapshots_df = make_df(
        spark,
        schemas.CHANNEL_SNAPSHOTS,
        [(n, "f", BASE_TIME, text) for n, text in enumerate(cases)],
    )
    featured_games = collect_sorted_rows(
        pick_featured_game(snapshots_df), "snapshot_id", "game_id"
    )
    assert featured_games == [
        (n, game_id) for n, game_id in enumerate(cases.values()) if game_id
    ]


def test_missing_ingest_time_defaults_to_processing_time(spark):
    messages_df = make_df(
        spark, schemas.MESSAGES, [("f", 0, BASE_TIME, "{}"), ("f", 1, None, "{}")]
    )
    (_, original_ts), (_, default_ts) = collect_sorted_rows(
        stamp_ingest_time(messages_df), "seq", "ingest_ts"
    )
    assert original_ts == BASE_TIME < default_ts
    assert all(
        row.ingest_ts > BASE_TIME
        for row in stamp_ingest_time(messages_df.drop("ingest_ts")).collect()
    )
