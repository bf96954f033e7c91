"""Queries for the game report, its individual steps and game search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyflow.functions import chess, clocks
from plyflow.jobs import report as jobs
from plyflow.operators import games, report, rows, search, sheets
from plyflow.operators.sequences import add_row_numbers
from plyflow.scratch import create_scratch_folder
from plyflow.sources.files import write_table
from plyflow.sources.tables import read_messages, read_table

_SHEET_ORDER = ("row_no",)


def _read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_rows"), read_table(
        spark, data_dir, "sheet_results"
    )


def _read_clean_log_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.clean_log_sheet(read_table(spark, data_dir, "sheet_rows"))


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.build_game_report(*_read_sheets(spark, data_dir))


def game_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the workbook's two sheets and return the written report."""
    return jobs.write_game_report(
        *_read_sheets(spark, data_dir), create_scratch_folder(spark)
    )


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: read messages, publish statistics and build the numbered report."""
    return jobs.feed_to_report(
        read_messages(spark, data_dir), create_scratch_folder(spark)
    )


def find_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching game card for each search term."""
    return search.find_games(
        _build_report(spark, data_dir), read_table(spark, data_dir, "search_terms")
    )


def shortest_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest ID prefix that uniquely identifies each game."""
    return search.find_shortest_prefixes(read_table(spark, data_dir, "sheet_rows"))


def export_game_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as sorted JSON cards and return them in file order."""
    return jobs.export_game_cards(
        _build_report(spark, data_dir), create_scratch_folder(spark)
    )


def game_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report as display text."""
    return report.format_game_cards(_build_report(spark, data_dir))


def sort_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the report rows in ``game_id`` order."""
    return add_row_numbers(
        _build_report(spark, data_dir).select("game_id"), ["game_id"]
    )


def winner_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's winner label for each game."""
    return _build_report(spark, data_dir).select("game_id", "winner_pretty")


def conform_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log sheet, write it with typed columns and return the stored table."""
    typed_df = sheets.validate_log_sheet(read_table(spark, data_dir, "sheet_rows"))
    return write_table(typed_df, create_scratch_folder(spark), "sheet_rows")


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the log sheet's column names and check that the required columns exist."""
    return sheets.conform_columns(
        spark.read.parquet(f"{data_dir}/sheet_rows.parquet"), sheets.REQUIRED_COLUMNS
    )


def select_stats_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the results sheet's moves, status and winner columns by matching keywords in their names."""
    return sheets.select_result_columns(read_table(spark, data_dir, "sheet_results"))


def normalize_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw winner value with its normalized form."""
    winner = chess.normalize_winner(col("winner_side")).alias("winner")
    return read_table(spark, data_dir, "sheet_results").select(
        "game_id", "winner_side", winner
    )


def coerce_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log sheet's clock columns to numbers."""
    return sheets.coerce_clocks(read_table(spark, data_dir, "sheet_rows")).select(
        "row_no", "wc", "bc"
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop log sheet rows with a missing game, player or colour."""
    return rows.drop_incomplete_rows(
        read_table(spark, data_dir, "sheet_rows"), *sheets.REQUIRED_COLUMNS
    )


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct game IDs in the log sheet."""
    return games.distinct_games(read_table(spark, data_dir, "sheet_rows"))


def modal_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent player name per game and side in the log sheet."""
    return games.get_most_frequent_players(_read_clean_log_sheet(spark, data_dir))


def pivot_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the white and black players of each game in the log sheet."""
    return games.pivot_players(modal_player(spark, data_dir))


def game_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's position within its game."""
    sheet_df = read_table(spark, data_dir, "sheet_rows").select("row_no", "game_id")
    return games.add_game_row_order(sheet_df, _SHEET_ORDER)


def clock_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last clock values of each timed game in the log sheet."""
    return games.get_clock_endpoints(
        _read_clean_log_sheet(spark, data_dir), _SHEET_ORDER
    )


def join_game_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game in the log sheet with its duration in seconds, or null if it has no clock values."""
    return games.compute_clock_durations(
        _read_clean_log_sheet(spark, data_dir), _SHEET_ORDER
    )


def game_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in seconds of each timed game in the log sheet."""
    return rows.drop_incomplete_rows(
        join_game_durations(spark, data_dir), "duration_sec"
    )


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game in the log sheet with its duration formatted as ``MM:SS``."""
    formatted_duration = clocks.format_duration(col("duration_sec")).alias("duration")
    return join_game_durations(spark, data_dir).select("game_id", formatted_duration)
