"""Test that multi-table updates are atomic and that a run only deletes directories it created."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plyflow.scratch import (
    CHECKPOINT_SETTING,
    Iteration,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from plyflow.sources import table_set
from plyflow.sources.table_set import Table, TableSet
from tests.support import make_df, collect_sorted_rows, settings

SCHEMA = "key string, n bigint"
LOG_TABLE = Table("log", SCHEMA)
SUMS_TABLE = Table(
    "sums", SCHEMA, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
)


def add_to_both_tables(tables, *rows):
    with tables.update():
        for table in (LOG_TABLE, SUMS_TABLE):
            tables.add(table, make_df(tables.spark, SCHEMA, rows))


def test_interrupted_update_rolls_back(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    add_to_both_tables(tables, ("a", 1))
    with pytest.raises(InterruptedError), tables.update():
        tables.replace(LOG_TABLE, make_df(spark, SCHEMA, [("b", 2)]))
        assert collect_sorted_rows(TableSet(spark, tmp_path).read(LOG_TABLE)) == [
            ("a", 1)
        ]
        raise InterruptedError
    for reader in (tables, TableSet(spark, tmp_path)):
        assert (
            reader.version,
            collect_sorted_rows(reader.read(LOG_TABLE)),
            collect_sorted_rows(reader.read(SUMS_TABLE)),
        ) == (1, [("a", 1)], [("a", 1)])


def test_empty_update_commits_no_version(spark, tmp_path):
    add_to_both_tables(TableSet(spark, tmp_path))
    reopened = TableSet(spark, tmp_path)
    assert (
        reopened.version,
        reopened.read(LOG_TABLE).columns,
        reopened.read(LOG_TABLE).count(),
    ) == (0, ["key", "n"], 0)


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableSet(spark, tmp_path)
    second_writer = TableSet(spark, tmp_path)
    add_to_both_tables(first_writer, ("a", 1))
    with pytest.raises(FileExistsError):
        add_to_both_tables(second_writer, ("b", 2))
    assert collect_sorted_rows(TableSet(spark, tmp_path).read(LOG_TABLE)) == [("a", 1)]


def test_compaction_preserves_data_and_deletes_only_current_run_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "COMPACT_AT", 2)
    monkeypatch.setattr(table_set, "GRACE_VERSIONS", 0)
    earlier_run = TableSet(spark, tmp_path)
    add_to_both_tables(earlier_run, ("a", 1))
    tables = TableSet(spark, tmp_path)
    for n in (2, 3, 4, 5):
        add_to_both_tables(tables, ("a", n), (None, 1))
    assert len(tables.paths(LOG_TABLE)) == 2
    assert tables.read(LOG_TABLE).count() == 9
    assert collect_sorted_rows(tables.read(SUMS_TABLE)) == [(None, 4), ("a", 15)]
    assert collect_sorted_rows(
        tables.lookup(SUMS_TABLE, make_df(spark, "key string", [("a",)]))
    ) == [("a", 15)]
    assert set((tmp_path / "tables" / "log").iterdir()) == set(
        map(Path, tables.paths(LOG_TABLE) + earlier_run.paths(LOG_TABLE))
    )


def test_lookup_handles_keys_exceeding_broadcast_limit(
    spark, tmp_path, monkeypatch, tiny_blocks
):
    monkeypatch.setattr("plyflow.operators.skew.MAX_BROADCAST_BYTES", 0)
    tables = TableSet(spark, tmp_path)
    add_to_both_tables(tables, ("b", 0), *[("a", n) for n in range(50)])
    assert collect_sorted_rows(
        tables.lookup(LOG_TABLE, make_df(spark, "key string", [("a",), ("a",)]))
    ) == [("a", n) for n in range(50)]


def test_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "BUCKET_ROWS", 20)
    monkeypatch.setattr(table_set, "COMPACT_AT", 2)
    table = Table("sums", SCHEMA, SUMS_TABLE.merge, bucket_by="key")
    tables = TableSet(spark, tmp_path)
    for n_rows in (15, 15, 400):
        with tables.update():
            tables.add(
                table, make_df(spark, SCHEMA, [(f"k{n}", n) for n in range(n_rows)])
            )
    matched_df = TableSet(spark, tmp_path).lookup(
        table, make_df(spark, "key string", [("k7",)])
    )
    assert collect_sorted_rows(matched_df) == [("k7", 21)]
    assert (
        sum("/sums/" in path for path in matched_df.inputFiles())
        == 2
        < len(tables.read(table).inputFiles()) / 10
    )


def test_iteration_retains_only_latest_state(spark):
    iteration, files = Iteration(), []
    state_df = spark.range(1, numPartitions=1)
    for _ in range(3):
        state_df, metrics = iteration.advance(
            state_df.selectExpr("id + 1 AS id"), value=F.max("id")
        )
        files += state_df.inputFiles()
    assert metrics == {"value": 3}
    assert [Path(path.removeprefix("file:")).exists() for path in files] == [
        False,
        False,
        True,
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "not-ours").mkdir()
    session = spark.newSession()
    with settings(
        session,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            CHECKPOINT_SETTING: tmp_path,
        },
    ):
        with scratch_scope():
            assert all(
                str(tmp_path) in path
                for path in materialize(session.range(3)).inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


def make_session_without_checkpoint_dir(master):
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(
            get_checkpoint_folder(make_session_without_checkpoint_dir("local[4]"))
        ).parent
        == tmp_path
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_session_without_checkpoint_dir("yarn"))
