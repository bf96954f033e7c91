"""Report jobs: build the sorted game report from a workbook or from messages, and export it as JSON cards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json

from plyflow.jobs.statistics import GAME_STATS, refresh_stats_tables
from plyflow.operators.ordered import RowNumber, scan
from plyflow.operators.report import build_game_report, to_json_cards
from plyflow.operators.rows import sort_rows
from plyflow.operators.sequences import add_row_numbers
from plyflow.scratch import materialize, scratch_scope
from plyflow.sources.files import write_lines, write_table
from plyflow.sources.log import RAW_DATA


def write_game_report(
    log_sheet: DataFrame, results: DataFrame | None, output: str
) -> DataFrame:
    """Write the report to ``<output>/report``, sorted by game."""
    return write_table(
        sort_rows(build_game_report(log_sheet, results), ["game_id"]), output, "report"
    )


def feed_to_report(messages: DataFrame, output: str) -> DataFrame:
    """Publish the statistics under ``<output>/stats``, then write the sorted report with row numbers."""
    tables = refresh_stats_tables(messages, f"{output}/stats")
    with scratch_scope():
        report = add_row_numbers(
            build_game_report(tables.read(RAW_DATA), tables.read(GAME_STATS)),
            ["game_id"],
        )
        return write_table(report.orderBy("position"), output, "report")


def write_game_cards(report: DataFrame, output: str) -> DataFrame:
    """Write the report to ``<output>/cards`` as JSON Lines, sorted by game and then by card."""
    return write_lines(
        sort_rows(to_json_cards(report), ["game_id", "card"]).select("card"),
        output,
        "cards",
    )


def export_game_cards(report: DataFrame, output: str) -> DataFrame:
    """Write the cards, then read them back with their ``game_id`` and ``position`` in the output files."""
    lines = materialize(write_game_cards(report, output))
    return scan(lines, [], ["line_no"], {"position": RowNumber()}).select(
        "position",
        from_json("line_text", "game_id string")["game_id"].alias("game_id"),
        col("line_text").alias("card"),
    )
