"""DataFrame helpers shared by the corpus operators: materialization, lookup joins and partition sizing."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from plyflow.scratch import materialize_and_measure

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_CHUNK = 4096
# A task can handle this many duplicates of a document, which is cheaper than shuffling all texts to deduplicate them.
_MAX_DUPLICATE_ROWS = 4


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write the rows to shared storage and read them back, with ``count`` and any other aggregate metrics.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    if original_value != "true":
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_and_measure(rows, count=count("*"), **metrics)
    finally:
        if original_value != "true":
            conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back.

    A materialized table is safe to join at any size: Spark broadcasts it only if its files are small. Otherwise,
    adaptive query execution can split skewed partitions, which it can't do on top of an aggregation.
    """
    return materialize_with_metrics(rows)[0]


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return the composite document key: the id, plus a text hash to distinguish rows that share an id."""
    return {"doc_id": col("doc_id").cast("long"), "variant": xxhash64(text_bytes())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def keyed_texts(documents: DataFrame, column: str) -> DataFrame:
    """Select each document's key and its text as bytes in ``column``, limiting duplicates of rows with a non-null id.

    Identical rows have the same hash, so salting can't spread them across tasks. If any id occurs more than
    ``_MAX_DUPLICATE_ROWS`` times, the rows are deduplicated before any shuffle.
    """
    texts = documents.select(*alias_columns(document_key()), text_bytes().alias(column))
    rows_per_id = texts.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    max_rows_per_id = rows_per_id.agg(F.max("count")).first()[0] or 0
    return (
        texts
        if max_rows_per_id <= _MAX_DUPLICATE_ROWS
        else materialize(texts.distinct())
    )


def enrich_from_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join to ``table`` and add columns derived from the match, replacing input columns of the same names.

    ``on`` maps the table's join keys to expressions over ``rows``; the comparison is null-safe. ``build_columns``
    receives the table's non-key columns as a struct, which is null for unmatched rows.
    """
    match = temp_column_name()
    left_keys = {f"{match}_wanted_{name}": expr for name, expr in on.items()}
    right_keys = {f"{match}_offered_{name}": col(name) for name in on}
    lookup_df = table.select(
        *alias_columns(right_keys),
        F.struct(*[name for name in table.columns if name not in on]).alias(match),
    )
    join_conditions = [
        col(left).eqNullSafe(col(right)) for left, right in zip(left_keys, right_keys)
    ]
    joined_df = rows.withColumns(left_keys).join(lookup_df, join_conditions, "left")
    return joined_df.withColumns(build_columns(col(match))).drop(
        match, *left_keys, *right_keys
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once and replacing columns of the same names."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def replicate_rows(rows: DataFrame, copies: Column, name: str) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``name``. Large copy counts are split across tasks."""
    start = col(name)
    chunks_df = rows.withColumn(
        name, explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(rows.sparkSession), xxhash64(*chunks_df.columns)
    )
    return repartitioned_df.withColumn(
        name, explode(sequence(start, least(start + _COPIES_PER_CHUNK, copies) - 1))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, total: float | None, per_group: float) -> int:
    """Return the number of groups for a target size of ``per_group``, rounded up to fill shuffle partitions evenly."""
    num_partitions = shuffle_partitions(spark)
    return num_partitions * max(1, math.ceil((total or 0) / per_group / num_partitions))


def group_evenly(rows: DataFrame, number: str) -> GroupedData:
    """Group by an ``int`` column, assigning groups to partitions round-robin to avoid hash partitioning skew."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), number).groupBy(
        number
    )
