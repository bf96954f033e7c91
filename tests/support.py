"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plyflow import schemas
from plyflow.plans.sql import get_equivalent_sql

BASE_TIME = datetime(2025, 3, 3, 12)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from mappings whose missing columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | Mapping]) -> str:
    """Write all standard tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def feed(
    payloads: Iterable[dict | str | None], feed_id: str = "f", first_seq: int = 0
) -> list[tuple]:
    """Build feed message rows with timestamps one second apart."""
    return [
        (
            feed_id,
            first_seq + i,
            timestamp_at(i),
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for i, payload in enumerate(payloads)
    ]


def side(name: str | None, rating: int | None = 1500) -> dict:
    return {"user": {"name": name}, "rating": rating}


def make_header(
    game_id: str | None,
    white: str | None = None,
    black: str | None = None,
    status="started",
    **overrides,
) -> dict:
    players = (
        {"players": {"white": side(white), "black": side(black)}}
        if white or black
        else {}
    )
    return {"id": game_id, "status": {"name": status}, **players, **overrides}


def make_move(
    lm: str | None, wc=None, bc=None, fen: str | None = "f", **overrides
) -> dict:
    return {"fen": fen, "lm": lm, "wc": wc, "bc": bc, **overrides}


def record(
    game_number: int,
    white: str | None,
    black: str | None,
    winner: str | None = None,
    **overrides,
) -> dict:
    """Build an exported game record that starts ``game_number`` minutes after ``BASE_TIME``."""
    return {
        "record_id": game_number,
        "id": f"g{game_number}",
        "created_at": timestamp_at(60 * game_number),
        "players": {"white": side(white), "black": side(black)},
        "status": "resign" if winner else "draw",
        "winner": winner,
        **overrides,
    }


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    actual = result_df.toArrow()
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL query."""
    assert_same_table(result_df, run_sql(data_dir, get_equivalent_sql(query_name)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_job_group_stage_metrics(spark: SparkSession, group_id: str) -> list:
    """Return the stage metrics for a job group. A streaming query's job group ID is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Stages may be missing in a long session: Spark evicts skipped stages from the status store first.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job with automatic broadcast joins disabled and return its stage metrics."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_job_group_stage_metrics(spark, group_id)


def measure_io_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return a job's total shuffle write, disk spill and output bytes, with automatic broadcast joins disabled."""
    stages = collect_stage_metrics(
        spark, lambda: job().write.format("noop").mode("overwrite").save()
    )
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )
