"""Read the report's input workbook, stored as a folder with one Parquet or CSV table per sheet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from plyflow.filesystem import Location
from plyflow.operators.sheets import conform_columns, has_row_order
from plyflow.sources.files import with_file_order

# Accepted names of the two sheets, after trimming and lowercasing.
LOG_SHEET_NAMES = ("raw_data", "raw-data", "rawdata")
RESULT_SHEET_NAMES = ("game_stats", "game-stats", "gamestats")


def _find_sheet(entries: Iterable[str], accepted_names: tuple[str, ...]) -> str | None:
    sheet_names = {
        entry: entry.lower().removesuffix(".parquet").removesuffix(".csv").strip()
        for entry in entries
    }
    return next(
        (entry for entry, name in sheet_names.items() if name in accepted_names), None
    )


def _read_sheet(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"', multiLine=True)
    return spark.read.parquet(path)


def load_report_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame | None]:
    """Load the log sheet (falling back to the first sheet by name) and the optional results sheet.

    If the log sheet has no ordering column, add ``row_no`` based on file order.
    """
    entries = Location(spark, folder).names()
    if not entries:
        raise ValueError(f"The workbook {folder} has no tables")
    log_df = _read_sheet(
        spark, f"{folder}/{_find_sheet(entries, LOG_SHEET_NAMES) or entries[0]}"
    )
    if not has_row_order(conform_columns(log_df)):
        log_df = with_file_order(log_df, "row_no")
    results_entry = _find_sheet(entries, RESULT_SHEET_NAMES)
    return log_df, (
        _read_sheet(spark, f"{folder}/{results_entry}") if results_entry else None
    )
