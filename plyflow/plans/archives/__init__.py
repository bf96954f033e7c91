"""Per-game archives of raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count_if, struct

from plyflow.jobs import archive as jobs
from plyflow.operators.archive import collect_records, key_records_by_game
from plyflow.scratch import create_scratch_folder
from plyflow.sources.tables import read_messages, read_table


def key_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain a game ID, keyed by that ID."""
    return key_records_by_game(read_messages(spark, data_dir)).select(
        "position.*", "game_id", "payload"
    )


def collect_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the records that carry each game's ID, in order, and count them."""
    return collect_records(key_records_by_game(read_messages(spark, data_dir)))


def _archive_as_arrays(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return jobs.write_game_arrays(
        jobs.archive_messages(read_messages(spark, data_dir), output), output
    )


def write_game_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages, write one JSON array per game, and return the lines of those arrays."""
    return _archive_as_arrays(spark, data_dir, create_scratch_folder(spark)).select(
        "line_text"
    )


def archive_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages, then count records and games by status in the written arrays."""
    output = create_scratch_folder(spark)
    return jobs.summarize_archive(_archive_as_arrays(spark, data_dir, output), output)


def extend_game_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each game's earliest capture, add the rest as an incremental load, and return the archive."""
    captures = read_table(spark, data_dir, "game_captures")
    root = create_scratch_folder(spark)
    first_capture_id = F.min(struct("fetched_ts", "capture_id"))["capture_id"]
    first_captures = captures.groupBy("game_id").agg(
        first_capture_id.alias("capture_id")
    )
    for load_no, join_type in enumerate(("left_semi", "left_anti")):
        tables = jobs.extend_capture_archive(
            captures.join(first_captures, "capture_id", join_type), root, load_no
        )
    archive = tables.read(jobs.CAPTURE_ARCHIVE)
    jobs.write_game_arrays(archive, root)
    return collect_records(
        archive, count_if(col("position.load_no") == 1).alias("n_added")
    )


def whole_game_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every game with all its moves, including those without a game ID, and return the archive."""
    return collect_records(
        jobs.archive_whole_games(
            read_messages(spark, data_dir), create_scratch_folder(spark)
        ),
        count_if("is_move").alias("n_moves"),
        array_size(collect_set("position.feed_id")).cast("bigint").alias("n_feeds"),
    )
