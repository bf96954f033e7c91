"""Test that incremental refreshes limit scans, deduplicate without a shuffle and match a full run on edge cases."""

import pytest

from plyflow import schemas
from plyflow.jobs.statistics import (
    GAME_STATS,
    PLAYER_STATS,
    ingest_log_rows,
    publish_stats_tables,
)
from plyflow.operators import stats
from plyflow.sources.log import MOVE_LOG, RAW_DATA
from plyflow.sources.table_set import TableSet
from plyflow.sources.tables import read_log, stream_table
from plyflow.streaming.moves import stream_refresh_stats
from plyflow.streaming.sink import AVAILABLE_NOW
from tests.support import (
    assert_same_rows,
    feed,
    make_df,
    make_header,
    make_move,
    collect_sorted_rows,
    settings,
    get_job_group_stage_metrics,
    collect_stage_metrics,
    write_tables,
)

N_ROWS = 2000


def make_log_row(feed_id: str | None, seq: int | None, **overrides) -> dict:
    return {
        "feed_id": feed_id,
        "seq": seq,
        "game_id": "g",
        "player": "ana",
        "last_move": "e2e4",
        **overrides,
    }


def test_batch_is_aggregated_in_one_pass_and_shuffled_only_by_feed(spark, tmp_path):
    messages = feed(
        [make_header("h", "ana", "bo"), *[make_move("e2e4")] * (N_ROWS - 1)],
        first_seq=N_ROWS - 5,
    )
    data_dir = write_tables(
        tmp_path / "in",
        feed_messages=messages,
        move_history=[make_log_row("f", n) for n in range(N_ROWS)],
    )
    stream_df = stream_table(spark, data_dir, "feed_messages")
    root = str(tmp_path / "root")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        query = stream_refresh_stats(
            stream_df, root, AVAILABLE_NOW, read_log(spark, data_dir)
        )
        query.awaitTermination()
    stages = get_job_group_stage_metrics(spark, query.runId)
    game_stats_df = TableSet(spark, root).read(GAME_STATS)
    assert collect_sorted_rows(game_stats_df, "game_id", "total_moves") == [
        ("g", N_ROWS),
        ("h", N_ROWS - 5),
    ]
    # Expected scans: messages once, extracted rows and history twice each, and the combined log once.
    assert 0 < sum(stage.inputRecords() for stage in stages) < 7.5 * N_ROWS
    # A single input file is also repartitioned across cores before parsing.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * N_ROWS


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_incremental_stats_match_full_recompute_on_edge_cases(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("plyflow.sources.log.MAX_BROADCAST_REPEATS", broadcast_limit)
    history = [
        *[make_log_row("a", 2, wc=float("nan"), bc=4.0)] * 2,
        make_log_row("a", 4, status="mate", winner="white"),
        make_log_row("a", 7, player=None, last_move=None, status="started"),
        make_log_row("a", 9, status="mate", winner="white"),
        make_log_row(None, 1, game_id="", player="", status="draw"),
        make_log_row("b", None, game_id=None, wc=3.0),
    ]
    duplicate_rows = [
        make_log_row("a", 2, game_id="repeat"),
        make_log_row("a", 7, game_id="repeat"),
    ]
    new_rows = [
        *[make_log_row("a", 5, winner="black")] * 2,
        make_log_row(None, 1, game_id=None, player=None),
        make_log_row("b", None, player="bo", wc=float("inf")),
        make_log_row("c", 2, player="bo", wc=float("-inf"), bc=1.0),
    ]
    tables = TableSet(spark, tmp_path)
    full_log_df = make_df(spark, schemas.RAW_DATA, history + new_rows)
    with tables.update():
        batch_df = make_df(spark, schemas.RAW_DATA, duplicate_rows + new_rows)
        ingest_log_rows(
            tables, batch_df, history=make_df(spark, schemas.RAW_DATA, history)
        )
    assert_same_rows(
        collect_sorted_rows(tables.read(RAW_DATA)), collect_sorted_rows(full_log_df)
    )
    assert_same_rows(
        collect_sorted_rows(tables.read(PLAYER_STATS)),
        collect_sorted_rows(stats.player_stats(full_log_df)),
    )
    assert collect_sorted_rows(tables.read(GAME_STATS)) == [
        ("", 1, "draw", None),
        ("g", 8, "mate", "white"),
    ]
    assert collect_sorted_rows(tables.read(MOVE_LOG.marks)) == [
        (None, 1),
        ("a", 9),
        ("b", None),
        ("c", 2),
    ]


def test_empty_batch_still_publishes_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        feed_messages=feed([None, "{}"]),
        move_history=[make_log_row("f", 0)],
    )
    stream_df = stream_table(spark, data_dir, "feed_messages")
    root = str(tmp_path / "root")
    stream_refresh_stats(
        stream_df, root, AVAILABLE_NOW, read_log(spark, data_dir)
    ).awaitTermination()
    assert collect_sorted_rows(TableSet(spark, root).read(GAME_STATS)) == [
        ("g", 1, None, None)
    ]


def test_dashboard_refresh_avoids_row_shuffle_and_key_scan(spark, tmp_path):
    def refresh_dashboard(first_seq):
        rows = [make_log_row("f", first_seq + n) for n in range(N_ROWS)]
        data_dir = write_tables(tmp_path / f"from-{first_seq}", move_history=rows)
        publish_stats_tables(
            read_log(spark, data_dir), str(tmp_path / "root"), str(tmp_path / "plain")
        )

    refresh_dashboard(0)
    stages = collect_stage_metrics(spark, lambda: refresh_dashboard(N_ROWS - 5))
    game_stats_df = spark.read.parquet(str(tmp_path / "plain" / "game_stats"))
    assert collect_sorted_rows(game_stats_df, "game_id", "total_moves") == [
        ("g", 2 * N_ROWS - 5)
    ]
    # Expected scans: stored log positions once, and new rows twice before the log append and twice after.
    assert 0 < sum(stage.inputRecords() for stage in stages) < 5.5 * N_ROWS
    assert sum(stage.shuffleWriteRecords() for stage in stages) < N_ROWS / 10


def test_dashboard_refresh_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    null_key_rows = [make_log_row("f", 0, game_id=None, player=None)]
    rows_with_duplicates = [
        make_log_row("f", 2, game_id="", player=""),
        make_log_row("f", 1),
        make_log_row("f", 1),
        make_log_row(None, 0, game_id=None),
    ]
    for batch in (
        null_key_rows,
        [],
        null_key_rows + rows_with_duplicates,
        rows_with_duplicates[:3],
    ):
        batch = make_df(spark, schemas.RAW_DATA, batch)
        tables = publish_stats_tables(
            batch, str(tmp_path / "root"), str(tmp_path / "plain")
        )
    assert tables.version == 2
    full_log_df = make_df(spark, schemas.RAW_DATA, null_key_rows + rows_with_duplicates)
    expected = {
        "raw_data": full_log_df,
        "player_stats": stats.player_stats(full_log_df),
        "game_stats": stats.game_stats(full_log_df),
    }
    for name, expected_df in expected.items():
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "plain" / name)), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
