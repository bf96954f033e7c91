"""Game records: the JSON Lines summary and the table of current exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyflow.functions.text import token_count
from plyflow.jobs import records as jobs
from plyflow.jobs.summary import summarize_records
from plyflow.operators import records
from plyflow.operators.exports import player_name_columns
from plyflow.scratch import create_scratch_folder
from plyflow.sources import files
from plyflow.sources.tables import read_log, read_table


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on the JSON lines, and return the status counts with both averages."""
    return summarize_records(
        read_table(spark, data_dir, "record_lines"), create_scratch_folder(spark)
    ).as_one_table()


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of the JSON lines in full."""
    return records.preview_records(read_table(spark, data_dir, "record_lines"))


def record_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field paths and types in the JSON lines to reveal schema drift."""
    return records.build_schema_report(read_table(spark, data_dir, "record_lines"))


def export_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored log as JSON Lines game records for the summary job, and return them."""
    return jobs.export_game_records(
        read_log(spark, data_dir), create_scratch_folder(spark)
    )


def games_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported records by status."""
    return records.games_by_status(read_table(spark, data_dir, "game_records"))


def move_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each exported record's move text contains a space, and its move count."""
    with_counts = records.with_move_counts(read_table(spark, data_dir, "game_records"))
    return with_counts.select("record_id", "nb_moves", "move_count")


def avg_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average both move count columns over all exported records."""
    return records.avg_moves(read_table(spark, data_dir, "game_records"))


def write_json_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both summaries of the exported records as JSON folders, and return the status counts."""
    results = {
        "games_by_status": games_by_status(spark, data_dir),
        "avg_moves": avg_moves(spark, data_dir),
    }
    return files.write_json_results(results, create_scratch_folder(spark))[
        "games_by_status"
    ]


def upsert_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports of finished games, then of in-progress games, and return each game's current record."""
    exports = read_table(spark, data_dir, "game_records")
    root = create_scratch_folder(spark)
    is_in_progress = col("status").eqNullSafe("started")
    jobs.upsert_game_records(exports.filter(~is_in_progress), root)
    current_records = jobs.upsert_game_records(
        exports.filter(is_in_progress), root
    ).read(jobs.CURRENT_RECORDS)
    n_moves = token_count(col("moves")).alias("move_count")
    return current_records.select(
        "id",
        "record_id",
        "status",
        "winner",
        "last_move_at",
        *player_name_columns(),
        n_moves
    )
