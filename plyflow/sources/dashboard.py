"""Mirror a table set to plain Parquet folders at fixed paths, for tools that can't read its commit log.

The folders contain only current rows. A refresh appends one partition to the log and rewrites only the
partitions of a keyed table that contain the updated keys. Rerun an interrupted refresh to complete it.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    format_string,
    pmod,
    xxhash64,
)

from plyflow.filesystem import Location
from plyflow.operators.rows import empty_table
from plyflow.operators.skew import filter_by_keys, materialize_keys
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize, materialize_and_measure
from plyflow.sources.files import write_table
from plyflow.sources.log import RAW_DATA
from plyflow.sources.table_set import Table, TableSet

PART_ROWS = 250_000
# New keys from this many refreshes share partitions, to avoid creating a small file per refresh.
REFRESHES_PER_PART = 60


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a Parquet folder, or return an empty DataFrame if it doesn't exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Location(spark, path).exists()
        else empty_table(spark, schema)
    )


def is_stale(tables: TableSet, folder: str) -> bool:
    """Return whether the folder is missing the last committed refresh."""
    latest_partition = Location(
        tables.spark, f"{folder}/{RAW_DATA.name}/refresh={tables.version}"
    )
    return tables.version > 0 and not latest_partition.exists()


def append_log_rows(tables: TableSet, new_df: DataFrame, folder: str) -> DataFrame:
    """Append and return the new rows, backfilling any missed refreshes. Call within ``TableSet.update``."""
    log_dir = Location(tables.spark, f"{folder}/{RAW_DATA.name}")
    if is_stale(tables, folder):
        mirrored_df = read_parquet_or_empty(
            tables.spark, log_dir.uri, "feed_id string, seq bigint, refresh bigint"
        )
        committed_df = mirrored_df.filter(col("refresh") <= tables.version)
        new_df = materialize(
            tables.read(RAW_DATA).join(committed_df, list(FEED_ORDER), "left_anti")
        )
    return write_table(new_df, log_dir.uri, f"refresh={tables.version + 1}")


def upsert_rows(
    tables: TableSet, table: Table, keys_df: DataFrame, folder: str
) -> None:
    """Upsert rows for the given keys, preserving each key's original partition. Call within ``TableSet.update``."""
    path, (key,) = f"{folder}/{table.name}", keys_df.columns
    lookup_keys = materialize_keys(keys_df)
    source_df = tables.lookup(table, lookup_keys)
    target_df = read_parquet_or_empty(
        tables.spark, path, f"{source_df.schema.toDDL()}, part string"
    )
    bucket = pmod(xxhash64(key), max(1, math.ceil(lookup_keys.n_complete / PART_ROWS)))
    new_partition = format_string(f"r{tables.version // REFRESHES_PER_PART}-%d", bucket)
    key_partitions_df = filter_by_keys(target_df.select(key, "part"), lookup_keys)
    updates_df, metrics = materialize_and_measure(
        source_df.join(key_partitions_df, key, "left").withColumn(
            "part", coalesce("part", new_partition)
        ),
        parts=collect_set("part"),
    )
    unchanged_df = target_df.filter(col("part").isin(list(metrics["parts"]))).join(
        updates_df, key, "left_anti"
    )
    writer = (
        updates_df.unionByName(unchanged_df)
        .repartition("part")
        .write.option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, mode="overwrite", partitionBy="part")
