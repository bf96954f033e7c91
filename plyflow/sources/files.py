"""Read text and JSON files, and write results to plain folders.

Each writer overwrites a named subfolder of the output location, leaves sibling folders untouched,
and returns the rows read back from storage.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from plyflow.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from plyflow.session import get_parallelism

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FORMAT_OPTIONS = {
    "json": {
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "maxStringLen": str(2**31 - 1),
        "mode": "FAILFAST",
    },
    "csv": {
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of captured game feeds, one file per fetch, into the ``game_captures`` columns.

    ``capture_id`` is the file path, ``game_id`` is the file name up to the first dot, and ``fetched_ts``
    is the file's modification time.
    """
    files_df = spark.read.option("recursiveFileLookup", "true").text(
        folder, wholetext=True
    )
    return files_df.select(
        col("_metadata.file_path").alias("capture_id"),
        substring_index("_metadata.file_name", ".", 1).alias("game_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_ts"),
        col("value").alias("body"),
    )


def with_file_order(df: DataFrame, column_name: str) -> DataFrame:
    """Add a key that sorts rows by file and position in the file. ``df`` must come directly from a file reader."""
    # Spark pads part numbers to only five digits, so longer ones wouldn't sort lexicographically.
    padded_path = regexp_replace("_metadata.file_path", r"(?<=/part-)(?=\d)", "0" * 10)
    sortable_path = regexp_replace(padded_path, r"(?<=/part-)0+(?=\d{10})", "").alias(
        "file"
    )
    # One task reads each split sequentially, so the ID increases within the split on every task attempt.
    sort_key = struct(
        sortable_path,
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("counter"),
    )
    return df.withColumn(column_name, sort_key)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any size as ``line_text``, with a ``line_no`` key that sorts lines in file order."""
    return with_file_order(spark.read.text(path), "line_no").withColumnRenamed(
        "value", "line_text"
    )


def read_partitioned_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read ``(line_text, <key>, line_no)`` from text files in many small ``<path>/<key>=<value>`` partitions.

    Caps the task count: Spark's default of a listing task per folder and a read task per few files outweighs the I/O.
    """
    n_tasks = get_parallelism(spark)
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING, min(n_tasks, int(original_parallelism))
    )
    try:
        lines_df = spark.read.schema(f"line_text string, {key} string").text(
            path, lineSep="\n"
        )
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)
    return with_file_order(lines_df, "line_no").coalesce(n_tasks)


def scan_game_records(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines game records, inferring the schema if none is given. Top-level arrays yield a row per element."""
    return spark.read.json(path, schema=schema, allowSingleQuotes=False)


def write_table(
    df: DataFrame, output_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``<output_dir>/<name>`` as Parquet, JSON Lines or CSV."""
    path = f"{output_dir}/{name}"
    options = _FORMAT_OPTIONS.get(file_format, {})
    df.write.mode("overwrite").format(file_format).options(**options).save(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .format(file_format)
        .options(**options)
        .load(path)
    )


def write_lines(lines_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a single text column to ``<output_dir>/<name>`` as UTF-8 lines, in partition order."""
    path = f"{output_dir}/{name}"
    lines_df.write.mode("overwrite").text(path)
    return read_lines(lines_df.sparkSession, path)


def write_json_results(
    results: Mapping[str, DataFrame | None], output_dir: str
) -> dict[str, DataFrame]:
    """Write one JSON folder per named result, skipping those that are None."""
    return {
        name: write_table(df, output_dir, name, "json")
        for name, df in results.items()
        if df is not None
    }


def export_tables(
    tables: Mapping[str, DataFrame], output_dir: str, as_csv: bool = False
) -> None:
    """Write named tables as a workbook of plain Parquet or CSV folders, for BI tools and manual editing."""
    for name, df in tables.items():
        write_table(
            df,
            output_dir,
            f"{name}.csv" if as_csv else name,
            "csv" if as_csv else "parquet",
        )
