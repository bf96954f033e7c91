"""Archive jobs: store each game's raw records and export them as JSON arrays."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get_json_object,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from plyflow.filesystem import Location
from plyflow.functions import json
from plyflow.operators.archive import (
    archive_key,
    parse_json_array_lines,
    to_json_array_lines,
    key_records_by_game,
    key_records_by_header,
    extract_record,
)
from plyflow.operators.captures import scan_captures
from plyflow.operators.records import games_by_status, split_records
from plyflow.operators.rows import empty_table
from plyflow.scratch import materialize
from plyflow.session import get_parallelism
from plyflow.sources.files import (
    read_partitioned_lines,
    write_json_results,
    write_lines,
    write_table,
)
from plyflow.sources.table_set import Table, TableSet

log = logging.getLogger(__name__)

MESSAGE_ARCHIVE = Table(
    "message_archive",
    "game_id string, position struct<feed_id:string,seq:bigint>, payload string",
    bucket_by="game_id",
)
CAPTURE_ARCHIVE = Table(
    "capture_archive",
    "game_id string, "
    "position struct<load_no:bigint,ingest_ts:timestamp_ntz,capture_no:bigint,capture_name:string,seq:bigint>, "
    "payload string",
)
_APPLIED_LOADS = Table("applied_loads", "load_no bigint")


def cluster_by_game(records: DataFrame) -> DataFrame:
    """Sort each partition by game so that single-game reads can skip unrelated pages. No shuffle is needed."""
    return records.sortWithinPartitions("game_id", "position")


def extend_capture_archive(captures: DataFrame, root: str, load_no: int) -> TableSet:
    """Append a load of captures to the archive under ``root``, skipping it if ``load_no`` was already applied.

    Loads may arrive out of order. A game's records are ordered by load number first.
    """
    tables = TableSet(captures.sparkSession, root)
    if not tables.read(_APPLIED_LOADS).filter(col("load_no") == load_no).isEmpty():
        log.warning("Load %d is already in %s and was not added again", load_no, root)
        return tables
    # Capture IDs are numbers in table sources and paths in directory sources, so each needs its own sort key.
    messages = scan_captures(captures).withColumns(
        {
            "load_no": lit(load_no),
            "capture_no": col("capture_id").try_cast("bigint"),
            "capture_name": col("capture_id").cast("string"),
        }
    )
    records = key_records_by_game(
        messages, ["load_no", "ingest_ts", "capture_no", "capture_name", "seq"]
    )
    with tables.update():
        tables.add(CAPTURE_ARCHIVE, cluster_by_game(records))
        tables.add(
            _APPLIED_LOADS,
            tables.spark.range(1, numPartitions=1).select(
                lit(load_no).alias("load_no")
            ),
        )
    return tables


def archive_messages(messages: DataFrame, output: str) -> DataFrame:
    """Write the messages that contain a game ID to ``<output>/archive``."""
    return write_table(
        cluster_by_game(key_records_by_game(messages)), output, "archive"
    )


def archive_whole_games(messages: DataFrame, output: str) -> DataFrame:
    """Write all headers and moves to ``<output>/archive``, including those without their own game ID."""
    return write_table(
        cluster_by_game(key_records_by_header(messages)), output, "archive"
    )


def read_archive(
    spark: SparkSession, root: str, game_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read the batch or streaming archive under ``root``, optionally filtered to ``game_ids``."""
    tables = TableSet(spark, root)
    existing_tables = [
        table for table in (MESSAGE_ARCHIVE, CAPTURE_ARCHIVE) if tables.has(table)
    ]
    archive = (
        tables.read(existing_tables[0])
        if existing_tables
        else spark.read.parquet(f"{root}/archive")
    )
    return (
        archive
        if game_ids is None
        else archive.filter(col("game_id").isin(list(game_ids)))
    )


def write_game_arrays(archive: DataFrame, output: str) -> DataFrame:
    """Write one JSON array per game to ``<output>/games``, one record per line, and return those lines."""
    # Line breaks in valid JSON only occur as whitespace between tokens, so they are safe to replace.
    return write_lines(
        to_json_array_lines(archive).select(regexp_replace("line", r"[\r\n]", " ")),
        output,
        "games",
    )


def write_game_files(archive: DataFrame, output: str) -> None:
    """Overwrite each input game's JSON array in ``<output>/game_files/game_id=<id>``, preserving other partitions.

    Intended for a few requested or recently changed games; a full archive would produce too many small files.
    IDs longer than 64 bytes might exceed the file name limit, so the path uses their SHA-256 hash instead.
    """
    partition_value = when(octet_length("game_id") <= 64, col("game_id")).otherwise(
        sha2("game_id", 256)
    )
    # Write cost scales with file count, and coalescing partitions by size would assign thousands of files to one task.
    lines = to_json_array_lines(
        archive.withColumn("game_id", partition_value),
        partitions=get_parallelism(archive.sparkSession),
    )
    writer = lines.write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy("game_id").text(f"{output}/game_files")


def read_game_files(spark: SparkSession, output: str) -> DataFrame:
    """Read ``<output>/game_files`` as one row per array element, with its position and the array length."""
    if not Location(spark, f"{output}/game_files").exists():
        return empty_table(
            spark, "game_id string, position bigint, record string, n_records bigint"
        )
    lines = read_partitioned_lines(spark, f"{output}/game_files", "game_id")
    return parse_json_array_lines(
        materialize(lines.withColumnRenamed("game_id", "array"))
    )


def summarize_archive(lines: DataFrame, output: str) -> DataFrame:
    """Count records and games by status in exported game arrays, and write ``<output>/games_by_status``."""

    def null_unless_string(path: str, raw_value: Column) -> Column:
        return when(json.is_string(json.get_path(col("record"), path)), raw_value)

    status, game_id, header_id = (
        col("written")[key] for key in ("status", "game_id", "id")
    )
    status_name = null_unless_string("status.name", get_json_object(status, "$.name"))
    elements = lines.withColumn("line_text", extract_record(col("line_text")))
    records = split_records(elements, "status:string,game_id:string,id:string").select(
        coalesce(status_name, null_unless_string("status", status)).alias("status"),
        archive_key(
            null_unless_string("game_id", game_id), null_unless_string("id", header_id)
        ).alias("game_id"),
    )
    counts = games_by_status(records, count_distinct("game_id").alias("distinct_games"))
    return write_json_results({"games_by_status": counts}, output)["games_by_status"]
