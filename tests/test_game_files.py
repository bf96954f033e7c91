"""Tests for per-game files. Work should be balanced across a bounded number of tasks."""

import json
from collections import Counter

from plyflow.jobs.archive import MESSAGE_ARCHIVE, read_game_files, write_game_files
from plyflow.plans import live
from tests.support import (
    timestamp_at,
    make_df,
    collect_sorted_rows,
    collect_stage_metrics,
    write_tables,
)


def test_game_files_are_balanced_with_bounded_task_count(spark, tmp_path):
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    game_ids = [f"g{n:04d}" for n in range(10 * max_tasks)]
    records = [
        (game_id, ("f", seq), json.dumps({"id": game_id, "n": seq}))
        for game_id in game_ids
        for seq in (1, 2)
    ]
    write_game_files(make_df(spark, MESSAGE_ARCHIVE.schema, records), str(tmp_path))
    files_by_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("game_files/*/part-*")
    )

    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    actual = []
    original_parallelism = spark.conf.get(parallelism_key)
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(read_game_files(spark, str(tmp_path)))
        ),
    )
    assert actual == [
        (game_id, seq, payload, 2) for game_id, (_, seq), payload in records
    ]
    assert max(stage.numTasks() for stage in stages) <= max_tasks
    assert max(files_by_task.values()) <= len(game_ids) / 4
    assert spark.conf.get(parallelism_key) == original_parallelism


def test_skips_invalid_records_and_deduplicates_offsets(spark, tmp_path):
    # The malformed values are synthetic.
    values = [
        b'{"id":"g"}',
        None,
        b"",
        b"\xff",
        b'{"id":',
        b'{"id":null}',
        b'{"id":""}',
        b'{"id":"g"}',
    ]
    records = [
        (0, offset, timestamp_at(0), None, value) for offset, value in enumerate(values)
    ]
    result_df = live.stream_game_files(
        spark, write_tables(tmp_path, topic_records=records * 2)
    )
    assert collect_sorted_rows(result_df) == [
        ("g", 1, '{"id":"g"}', 2),
        ("g", 2, '{"id":"g"}', 2),
    ]
