"""Tests for reconstructing games from partial, overlapping and interleaved feed fragments."""

from collections import defaultdict

from plyflow import schemas, scratch
from plyflow.analytics.reconstruction import reconstruct_games
from plyflow.plans import audits
from plyflow.plans.sql import get_equivalent_sql
from tests.support import (
    feed,
    make_df,
    make_header,
    make_move,
    collect_sorted_rows,
    run_sql,
    to_tuples,
)

SETUP_MESSAGE = {"fen": "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w"}
FIRST_MOVE_FEN = "rnbqkbnr/pppppppp/8/8/4P3/8/PPPP1PPP/RNBQKBNR b"


def make_plies(*plies, **fields):
    """Build move messages named by ply number. Positions after the first ply use placeholder FENs."""
    return [
        make_move(
            f"m{n}",
            fen=FIRST_MOVE_FEN if n == 1 else f"board{n} {'wb'[n % 2]}",
            **fields,
        )
        for n in plies
    ]


def make_game_messages(game_id, *plies):
    return [make_header(game_id), SETUP_MESSAGE, *make_plies(*plies)]


def result(game_id):
    return make_header(game_id, status="mate")


FEEDS = {
    "a": [
        *make_game_messages("cut", 1, 2),
        *make_game_messages("resumed", 1, 2, 2, 3),
        make_header("resumed"),
        *make_plies(4, 5),
        result("resumed"),
        *make_plies(1, 2, 3, 4, 5),
        result("headerless"),
        *make_game_messages("late", 1, 2, 3),
        *make_game_messages("interrupted", 1, 2),
        *make_plies(4, 5, game_id="late"),
        *make_plies(3, 4, 5),
        *make_plies(1, 2, 3, 4, 5),
        result("headerless after a cut"),
        *make_game_messages("patched", 1, 2, 4, 5),
        *make_game_messages("overlapping", 1, 2),
        *make_game_messages("disjoint", 1, 2, 3),
        *make_game_messages("unspelt", 1, 2),
        make_move(None, fen="board3 b"),
        *make_plies(4, 5),
        *make_game_messages("lossy", 1, 2, 4),
    ],
    "b": [
        result("cut"),
        SETUP_MESSAGE,
        *make_plies(1, 2, 3, 4, 5),
        *make_game_messages("patched", 1, 3, 4),
        make_header("overlapping"),
        *make_plies(2, 3, 4, 5),
        make_header("disjoint"),
        *make_plies(4, 5),
        *make_game_messages("unspelt", 1, 2, 3),
    ],
}


def collect_move_lists(reconstructed_df):
    moves_by_game = defaultdict(list)
    for game_id, ply, move in collect_sorted_rows(
        reconstructed_df, "game_id", "ply", "last_move"
    ):
        moves_by_game[game_id].append(move)
        assert ply == len(moves_by_game[game_id])
    return moves_by_game


def test_reconstructs_games_from_all_fragment_types(spark, tiny_blocks):
    messages = [
        row for feed_id, payloads in FEEDS.items() for row in feed(payloads, feed_id)
    ]
    reconstructed_df = reconstruct_games(make_df(spark, schemas.MESSAGES, messages))
    moves_by_game = collect_move_lists(reconstructed_df)
    assert moves_by_game.pop("lossy") == ["m1", "m2", "m4"]
    assert len(moves_by_game) == 10
    assert moves_by_game == dict.fromkeys(moves_by_game, ["m1", "m2", "m3", "m4", "m5"])
    assert collect_sorted_rows(
        reconstructed_df.filter("follows_gap"), "game_id", "last_move"
    ) == [("lossy", "m4")]


def test_single_fetch_games_are_materialized_only_by_feed_and_by_game(
    spark, monkeypatch
):
    feeds = {
        f"feed{n}": make_game_messages(f"whole{n}", *range(1, 51)) for n in range(20)
    } | FEEDS
    messages_df = make_df(
        spark,
        schemas.MESSAGES,
        [row for feed_id, payloads in feeds.items() for row in feed(payloads, feed_id)],
    )
    written_dfs, original_write = [], scratch._write
    monkeypatch.setattr(
        scratch,
        "_write",
        lambda df, folder: written_dfs.append(original_write(df, folder))
        or written_dfs[-1],
    )
    moves_by_game = collect_move_lists(reconstruct_games(messages_df))
    assert [moves_by_game[f"whole{n}"] for n in range(20)] == [
        [f"m{ply}" for ply in range(1, 51)]
    ] * 20
    assert moves_by_game["patched"] == ["m1", "m2", "m3", "m4", "m5"]
    move_dfs = [
        df.filter("feed_id LIKE 'feed%' AND seq >= 2")
        for df in written_dfs
        if "seq" in df.columns
    ]
    assert sum(df.count() for df in move_dfs) == 2 * 20 * 50


def test_reconstruction_matches_more_exports_than_single_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exported_moves = dict(
        to_tuples(
            run_sql(data_dir, get_equivalent_sql("current_games")).select(
                ["id", "move_list"]
            )
        )
    )
    audit_rows = run_sql(data_dir, get_equivalent_sql("feed_completeness")).to_pylist()
    fully_received_ids = {
        row["game_id"]
        for row in audit_rows
        if row["verdict"] == "complete" and row["record_moves"]
    }
    moves_by_game = collect_move_lists(audits.reconstruct_games(spark, data_dir))
    exact_match_ids = {
        game_id
        for game_id, moves in moves_by_game.items()
        if moves == exported_moves.get(game_id)
    }
    assert len(fully_received_ids - exact_match_ids) <= 0.005 * len(fully_received_ids)
    assert len(exact_match_ids) >= 1.1 * len(fully_received_ids)
    pairs = [
        (moves, exported_moves[game_id])
        for game_id, moves in moves_by_game.items()
        if exported_moves.get(game_id)
    ]
    # Accept prefix and suffix matches: either list may be truncated, and a feed may start mid-game.
    matches = [
        actual[: len(expected)] == expected[: len(actual)]
        or actual == expected[-len(actual) :]
        for actual, expected in pairs
    ]
    assert sum(matches) >= 0.99 * len(pairs)
