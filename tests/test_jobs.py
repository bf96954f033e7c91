"""Integration tests that run jobs through the CLI, as a scheduler would. Malformed inputs are synthetic."""

import json
import logging
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plyflow import schemas
from plyflow.cli import main
from plyflow.jobs import archive, records, statistics
from plyflow.operators.archive import to_json_array_lines, key_records_by_game
from plyflow.operators.captures import scan_captures
from plyflow.operators.records import avg_moves, games_by_status, preview_records
from plyflow.sources import files, topic
from plyflow.sources.log import load_history
from plyflow.sources.table_set import TableSet
from plyflow.sources.tables import read_log
from tests.support import (
    BASE_TIME,
    timestamp_at,
    feed,
    make_df,
    make_header,
    make_move,
    record,
    collect_sorted_rows,
    settings,
    write_tables,
)

GAME_MESSAGES = [
    make_header("g1", "ana", "bo"),
    make_move("e2e4", 180, 180),
    "{torn",
    make_move("e7e5", 100, 170),
    make_header("g1", status="mate", winner="black"),
]
REPORT_ROW = ("g1", "ana", "bo", 2, "mate", "⚫ bo", "01:30")


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def read_parquet_rows(directory):
    """Read a directory's Parquet part files as tuples, preserving file and row order."""
    return [
        tuple(row.values())
        for path in sorted(directory.glob("part-*"))
        for row in pq.read_table(path).to_pylist()
    ]


def read_json_lines(directory):
    return [
        json.loads(line)
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def read_json_values(directory):
    """Parse consecutive JSON values from a directory's concatenated part files, regardless of line breaks."""
    text = b"".join(
        path.read_bytes() for path in sorted(directory.glob("part-*"))
    ).decode()
    values = []
    while text:
        value, end = json.JSONDecoder().raw_decode(text)
        values.append(value)
        text = text[end:].lstrip()
    return values


def write_files(directory, contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return directory


@pytest.fixture
def messages(spark, tmp_path):
    return f"{write_tables(tmp_path / 'in', feed_messages=feed(GAME_MESSAGES))}/feed_messages.parquet"


def test_extract_quarantines_malformed_payloads(run, messages, tmp_path):
    run("extract", messages, tmp_path)
    assert sorted(row[1] for row in read_parquet_rows(tmp_path / "raw_data")) == [
        0,
        1,
        3,
        4,
    ]
    assert read_parquet_rows(tmp_path / "quarantine") == [
        ("f", 2, timestamp_at(2), "{torn")
    ]


def test_refresh_is_idempotent(spark, run, messages, tmp_path):
    root = tmp_path / "stats"
    for _ in range(2):
        run("refresh", messages, root, "--history", tmp_path / "none-yet")
    assert TableSet(spark, root).version == 1
    assert load_history(spark, str(root)).count() == 4

    run("export", root, tmp_path / "book", "--csv")
    for workbook in (root, tmp_path / "book"):
        run("report", workbook, tmp_path)
        assert read_parquet_rows(tmp_path / "report") == [REPORT_ROW]
        assert [
            card["total_moves"] for card in read_json_lines(tmp_path / "cards")
        ] == ["2"]


def test_refresh_writes_only_affected_games_and_players(spark, data_root, tmp_path):
    before = statistics.publish_stats_tables(
        read_log(spark, f"{data_root}/sf0.01"), str(tmp_path)
    )
    most_active_player, num_games = max(
        collect_sorted_rows(
            before.read(statistics.PLAYER_STATS), "player", "num_games"
        ),
        key=lambda row: row[1],
    )
    new_messages_df = make_df(
        spark,
        schemas.MESSAGES,
        feed(
            [
                make_header("new", most_active_player, "novice"),
                make_move("e2e4"),
                make_move("e7e5"),
            ]
        ),
    )
    after = statistics.refresh_stats_tables(new_messages_df, str(tmp_path))
    rows_written = {
        directory.parent.name: len(read_parquet_rows(directory))
        for directory in tmp_path.glob("tables/*/v2-*")
    }
    assert rows_written == {
        "raw_data": 3,
        "raw_data_marks": 1,
        "game_stats": 1,
        "player_stats": 2,
        "seats": 2,
    }
    assert (most_active_player, num_games + 1) in collect_sorted_rows(
        after.read(statistics.PLAYER_STATS), "player", "num_games"
    )
    assert (
        after.read(statistics.GAME_STATS).count()
        == before.read(statistics.GAME_STATS).count() + 1
    )
    assert after.version == 2


def test_feed_to_report_and_search_end_to_end(run, messages, tmp_path):
    run("feed-to-report", messages, tmp_path)
    assert read_parquet_rows(tmp_path / "report") == [(1, *REPORT_ROW)]
    searches_dir = write_tables(
        tmp_path / "searches", search_terms=[(1, BASE_TIME, " G"), (2, BASE_TIME, "")]
    )
    run("search", tmp_path / "stats", f"{searches_dir}/search_terms.parquet", tmp_path)
    assert sorted(row[:3] for row in read_parquet_rows(tmp_path / "answers")) == [
        (1, "prefix", "g1"),
        (2, "none", None),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1])
def test_append_matches_columns_by_name_and_preserves_existing_rows(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("plyflow.sources.log.MAX_BROADCAST_SPANS", broadcast_limit)
    first_batch_df = make_df(
        spark, "player string, seq int, feed_id string", [("ana", 5, "f")]
    )
    second_batch_df = make_df(
        spark,
        "feed_id string, seq int, color string",
        [("f", 5, "white"), ("f", 2, "black")],
    )
    statistics.append_history(first_batch_df, str(tmp_path))
    merged_df = statistics.append_history(second_batch_df, str(tmp_path))
    assert collect_sorted_rows(merged_df, "seq", "player", "color", "is_new") == [
        (2, None, "black", True),
        (5, "ana", None, False),
    ]


def test_report_matches_sheets_and_columns_by_normalized_name(run, tmp_path):
    sheets = {
        "a notes.csv": "text\nignored\n",
        " Raw-Data .csv": " Game_ID ,PLAYER,Color,WC,bc\nz,ana,White,90,90\nz,bo, b,80,x\nz,bo,b,70,50\nA,cy,w,,\n",
        "GameStats.csv": "Game_id,ptal_move,total_moves,End Status,winner.side\nz,7,8,mate,Noir\n",
    }
    run("report", write_files(tmp_path / "book", sheets), tmp_path)
    assert read_parquet_rows(tmp_path / "report") == [
        ("A", "cy", None, None, None, "—", None),
        ("z", "ana", "bo", 7, "mate", "⚫ bo", "01:00"),
    ]


@pytest.mark.parametrize(
    "results", [{}, {"game_stats.csv": "game_id,remark\ng,fine\n"}]
)
def test_report_handles_missing_results_and_clocks(run, tmp_path, results):
    run(
        "report",
        write_files(
            tmp_path / "book",
            {"first.csv": "game_id,player,color\ng,NA,w\n", **results},
        ),
        tmp_path,
    )
    assert read_parquet_rows(tmp_path / "report") == [
        ("g", "NA", None, None, None, "—", None)
    ]


def test_report_missing_column_error_lists_available_columns(run, tmp_path):
    with pytest.raises(ValueError, match=r"\['color'\].*'game_id', 'player', 'side'"):
        run(
            "report",
            write_files(
                tmp_path / "book", {"raw_data.csv": "game_id,Player,side\ng,a,w\n"}
            ),
            tmp_path,
        )


def test_summary_reports_columns_and_overwrites_its_results(run, tmp_path, caplog):
    lines = '{"status":"mate","moves":"a b c"}\n\n[{"status":{"name": "x", "id": 1}},{"moves":""}]\n{"torn\n'
    input_dir = write_files(tmp_path / "records", {"a.json": lines})
    with caplog.at_level(logging.INFO, "plyflow"):
        run("summarize", input_dir, tmp_path)
    column_types = {
        row["name"]: row["type"] for row in read_json_lines(tmp_path / "columns")
    }
    assert column_types == {"moves": "string", "status": "object or string"}
    assert caplog.text.count("Record: ") == 4
    counts = {
        row.get("status"): row["nb_games"]
        for row in read_json_lines(tmp_path / "games_by_status")
    }
    assert counts == {"mate": 1, '{"name":"x","id":1}': 1, None: 2}
    assert read_json_lines(tmp_path / "avg_moves") == [
        {"avg_moves": 0.5, "avg_move_count": 1.5}
    ]

    for output_dir in (tmp_path, tmp_path / "fresh"):
        run("summarize", input_dir, output_dir, "--schema", "status string")
        assert read_json_lines(output_dir / "avg_moves") == []
    assert not (tmp_path / "fresh" / "avg_moves").exists()


def test_summary_reports_all_columns_and_accepts_explicit_schema(run, tmp_path):
    wide_record = {f"field{n}": n for n in range(10_050)} | {
        "status": {"id": 3, "name": "mate"},
        "moves": ["a", "b", "c"],
    }
    input_dir = write_files(tmp_path / "records", {"a.json": json.dumps(wide_record)})
    run("summarize", input_dir, tmp_path)
    assert sorted(
        row["name"] for row in read_json_lines(tmp_path / "columns")
    ) == sorted(wide_record)
    run(
        "summarize",
        input_dir,
        tmp_path,
        "--schema",
        "status struct<name:string>, moves array<string>",
    )
    assert read_json_lines(tmp_path / "games_by_status") == [
        {"status": '{"name":"mate"}', "nb_games": 1}
    ]
    assert read_json_lines(tmp_path / "avg_moves") == [
        {"avg_moves": 1.0, "avg_move_count": 3.0}
    ]


def test_preview_returns_first_five_records_untruncated(spark):
    long_record = {"moves": "e2e4 " * 9000}
    lines = [
        *[" ", "[ ]"] * 5,
        json.dumps(long_record),
        "{torn",
        '[{"n":1},{"n":2},{"n":3},{"n":4}]',
        '{"n":5}',
    ]
    preview_rows = collect_sorted_rows(
        preview_records(
            make_df(spark, schemas.RECORD_LINES, list(enumerate(lines))[::-1])
        )
    )
    assert [text and json.loads(text) for _, _, text in preview_rows] == [
        long_record,
        None,
        {"n": 1},
        {"n": 2},
        {"n": 3},
    ]


def test_typed_records_allow_nested_status_and_missing_moves(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "records",
        {"a.json": '[{"status":{"name":"mate"}},{"status":{"name":"mate"}}]\n'},
    )
    records_df = files.scan_game_records(spark, str(input_dir))
    assert collect_sorted_rows(games_by_status(records_df)) == [(("mate",), 2)]
    assert avg_moves(records_df) is None
    assert collect_sorted_rows(
        avg_moves(make_df(spark, "moves array<string>", [(["a", "b"],), (["a"],)]))
    ) == [(0.5, 1.5)]


def test_collector_reads_capture_files_and_preserves_feed_order(spark, run, tmp_path):
    captures_dir = write_files(
        tmp_path / "captures",
        {"g1.ndjson": '{"id":"g1"}\r\n \n{torn\n"é"', "g2.ndjson": ""},
    )
    captures_df = scan_captures(files.read_capture_files(spark, str(captures_dir)))
    assert collect_sorted_rows(captures_df, "seq", "payload") == [
        (0, '{"id":"g1"}'),
        (2, "{torn"),
        (3, '"é"'),
    ]

    channels_json = '{"z":{},"m":{"gameId":"g1"},"a":{"gameId":"g2"}}'
    snapshots_dir = write_tables(
        tmp_path / "in",
        channel_snapshots=[
            (2, "f", timestamp_at(0), channels_json),
            (1, "f", timestamp_at(1), channels_json),
        ],
    )
    run(
        "collect",
        f"{snapshots_dir}/channel_snapshots.parquet",
        captures_dir,
        tmp_path,
        "--capture-files",
    )
    values = [b'{"id":"g1"}', '"é"'.encode()]
    assert read_parquet_rows(tmp_path / "topic") == [
        (i, 2 - i // 2, "g1", b"f", values[i % 2]) for i in range(4)
    ]


def test_feed_to_report_accepts_capture_files(run, tmp_path):
    captures_dir = write_files(
        tmp_path / "captures",
        {"g1.ndjson": "\n".join(row[3] for row in feed(GAME_MESSAGES))},
    )
    run("feed-to-report", captures_dir, tmp_path, "--capture-files")
    assert read_parquet_rows(tmp_path / "report") == [(1, *REPORT_ROW)]


def test_encodes_and_decodes_kafka_records(spark):
    producer_records = topic.to_producer_records(
        make_df(spark, schemas.MESSAGES, feed(["é", None, "c"])[::-1])
    ).collect()
    assert [tuple(row) for row in producer_records] == [
        (b"f", "é".encode()),
        (b"f", None),
        (b"f", b"c"),
    ]
    consumed_df = make_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(*producer_records[0], 3, 9, BASE_TIME), (None, b"\xff", 3, 10, BASE_TIME)],
    )
    decoded = collect_sorted_rows(
        topic.decode_records(topic.from_kafka_columns(consumed_df))
    )
    assert decoded == [
        (3, 9, "f", BASE_TIME, "é", None),
        (3, 10, "3", BASE_TIME, None, "bad_utf8"),
    ]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 0)])
def test_archive_loads_are_idempotent_and_ordered_by_load_number(run, tmp_path, order):
    loads = [
        [
            (9, "a", timestamp_at(9), '{"id":"a","n":1}\n{"id":"b"}'),
            (10, "a", timestamp_at(9), '{"id":"a","n":2}'),
        ],
        [(1, "a", timestamp_at(0), '{"game_id":"a", "id":"b"}')],
    ]
    for load_no in order:
        input_dir = write_tables(tmp_path / "in", game_captures=loads[load_no])
        run(
            "archive-captures",
            f"{input_dir}/game_captures.parquet",
            tmp_path / "root",
            "--load",
            load_no,
        )
    run("deliver", tmp_path / "root", tmp_path, "--game", "a")
    assert read_json_values(tmp_path / "games") == [
        [{"id": "a", "n": 1}, {"id": "a", "n": 2}, {"game_id": "a", "id": "b"}]
    ]


def test_summary_reads_exported_records(run, messages, tmp_path):
    run("extract", messages, tmp_path)
    run("export-records", tmp_path / "raw_data", tmp_path)
    run("summarize", tmp_path / "game_records", tmp_path)
    assert read_json_lines(tmp_path / "avg_moves") == [
        {"avg_moves": 1.0, "avg_move_count": 2.0}
    ]


def test_whole_game_delivery_includes_moves(run, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", feed_messages=feed([*GAME_MESSAGES, '{"id":\n"g2"}'])
    )
    run("archive", f"{input_dir}/feed_messages.parquet", tmp_path, "--whole-games")
    run("deliver", tmp_path, tmp_path / "one", "--game", "g2")
    assert read_json_values(tmp_path / "one" / "games") == [[{"id": "g2"}]]
    assert sorted(read_json_values(tmp_path / "games"), key=len) == [
        [{"id": "g2"}],
        [*GAME_MESSAGES[:2], *GAME_MESSAGES[3:]],
    ]


def test_20_mb_game_is_written_as_single_json_array(spark, tmp_path, tiny_blocks):
    game = [{"id": "g", "n": n, "note": "x" * 30_000} for n in range(700)]
    archive_df = archive.archive_messages(
        make_df(spark, schemas.MESSAGES, feed(game)[::-1]), str(tmp_path)
    )
    archive.write_game_arrays(archive_df, str(tmp_path))
    archive.write_game_files(archive_df, str(tmp_path))
    for output_dir in (tmp_path / "games", tmp_path / "game_files" / "game_id=g"):
        (path,) = [path for path in output_dir.glob("part-*") if path.stat().st_size]
        assert json.loads(path.read_text()) == game


def test_oversized_game_is_split_across_consecutive_part_files(
    spark, tmp_path, tiny_blocks
):
    games = [
        [{"id": "a"}],
        [{"id": "g", "n": n} for n in range(300)],
        [{"id": "z"}] * 2,
    ]
    archive_df = key_records_by_game(
        make_df(spark, schemas.MESSAGES, feed(sum(games, [])))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files.write_lines(
            to_json_array_lines(archive_df, part_bytes=1000).select("line"),
            str(tmp_path),
            "games",
        )
    assert len(list((tmp_path / "games").glob("part-*"))) > 3
    assert read_json_values(tmp_path / "games") == games


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "lines",
        {f"part-{n:05d}-x.txt": f"{n}\n" for n in (100_000, 20_000, 3)},
    )
    assert [
        row.line_text
        for row in files.read_lines(spark, str(input_dir)).orderBy("line_no").collect()
    ] == [
        "3",
        "20000",
        "100000",
    ]


def test_upsert_is_idempotent_order_independent_and_quarantines_null_ids(
    spark, run, tmp_path
):
    newer = [record(2, "a", "b", id="g"), record(3, "a", "b", id=None)]
    older = [record(1, "a", "b", "white", id="g")]
    for batch in (newer, older, newer):
        run(
            "upsert",
            f"{write_tables(tmp_path / 'in', game_records=batch)}/game_records.parquet",
            tmp_path / "root",
        )
    tables = TableSet(spark, tmp_path / "root")
    assert collect_sorted_rows(
        tables.read(records.CURRENT_RECORDS), "id", "record_id", "winner"
    ) == [("g", 2, None)]
    assert collect_sorted_rows(
        tables.read(records.UNIDENTIFIED_RECORDS), "record_id"
    ) == [(3,)]


def test_stream_and_query_commands(run, messages, tmp_path):
    run("stream", "scoreboard", messages, tmp_path / "root", "--once")
    run("export", tmp_path / "root", tmp_path)
    assert read_parquet_rows(tmp_path / "scoreboard") == [
        ("f", "g1", "mate", "black", 2, "f", "e7e5", 100.0, 170.0, 4)
    ]
    run("query", "feed_segments", tmp_path / "in", tmp_path)
    assert len(read_parquet_rows(tmp_path / "feed_segments")) == 2


def test_unicode_is_preserved_under_non_utf8_locale(spark, tmp_path):
    json_records = [
        '{"z": "Zoë", "a": 1.50, "é": {"ü+%41": 1}}',
        r'{"ü": "], \"", "status": {"id": 1e2, "by": "\u00e9 é"}, "\u00e9": {}}',
        r'{"status": 1.0, "\\u00e9": null, "\ud835\udd0e": [1, 2]}',
    ]
    input_dir = write_tables(
        tmp_path / "in",
        feed_messages=feed([make_header("é", "棋\U0001d50e"), make_move("e2e4")]),
        record_lines=[
            (1, f" {json_records[0]}"),
            (2, f"[ {json_records[1]} ,{json_records[2]}]"),
        ],
    )
    query_names = ("preview_records", "record_schema_report", "batch_summary")
    cli_calls = [["query", name, input_dir, str(tmp_path)] for name in query_names]
    cli_calls.append(["extract", f"{input_dir}/feed_messages.parquet", str(tmp_path)])
    command = [
        sys.executable,
        "-c",
        f"from plyflow.cli import main; list(map(main, {cli_calls}))",
    ]
    subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        env=os.environ | {"LC_ALL": "C"},
        check=True,
        timeout=300,
    )

    assert max(read_parquet_rows(tmp_path / "raw_data"))[3:5] == ("é", "棋\U0001d50e")
    assert [
        row[2] for row in read_parquet_rows(tmp_path / "preview_records")
    ] == json_records
    assert {row[0] for row in read_parquet_rows(tmp_path / "batch_summary")} == {
        None,
        "1.0",
        '{"id":1e2,"by":"é é"}',
    }
    field_counts = {
        row[0]: row[2]
        for row in read_parquet_rows(tmp_path / "record_schema_report")
        if row[0][0] not in "azs"
    }
    assert field_counts == {"é": 2, "é.ü+%41": 1, "ü": 1, r"\u00e9": 1, "\U0001d50e": 1}
