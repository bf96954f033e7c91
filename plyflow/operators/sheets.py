"""Normalize column names, colour labels and text clock values in hand-edited sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import NumericType

from plyflow.functions.chess import side_of
from plyflow.functions.clocks import CLOCKS
from plyflow.functions.text import decimal_number, finite_or_null, strip
from plyflow.schemas import FEED_ORDER

REQUIRED_COLUMNS = ("game_id", "player", "color")
# Maps each result column in the report to the keyword that identifies its source column in a sheet.
RESULT_COLUMNS = {"total_moves": "move", "status": "status", "winner": "winner"}


def conform_columns(sheet: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Trim and lower-case the column names, and fail if a required one is missing."""
    names = [name.strip().lower() for name in sheet.columns]
    missing = [name for name in required if name not in names]
    if missing:
        raise ValueError(f"Missing columns {missing}; the columns found are {names}")
    return sheet.toDF(*names)


def has_row_order(sheet: DataFrame) -> bool:
    return "row_no" in sheet.columns or set(FEED_ORDER) <= set(sheet.columns)


def get_order_columns(sheet: DataFrame) -> Sequence[str]:
    """Return a log sheet's sort columns: ``row_no`` if present, otherwise the feed position."""
    if not has_row_order(sheet):
        raise ValueError(
            f"Rows need row_no, or feed_id and seq; the columns found are {sheet.columns}"
        )
    return ("row_no",) if "row_no" in sheet.columns else FEED_ORDER


def _parse_clock(sheet: DataFrame, col_name: str) -> Column:
    if col_name not in sheet.columns:
        return lit(None).cast("double")
    if isinstance(sheet.schema[col_name].dataType, NumericType):
        return finite_or_null(col(col_name).cast("double"))
    # Padded values are rare and stripping costs more than parsing, so strip only as a fallback.
    text = col(col_name).cast("string")
    return coalesce(decimal_number(text), decimal_number(strip(text)))


def coerce_clocks(sheet: DataFrame) -> DataFrame:
    """Coerce ``wc`` and ``bc`` to finite numbers; unparseable values and missing columns become null."""
    return sheet.withColumns({name: _parse_clock(sheet, name) for name in CLOCKS})


def clean_log_sheet(sheet: DataFrame) -> DataFrame:
    """Conform a log sheet's column names, parse its clocks, and normalize ``color`` to white, black or null."""
    conformed = conform_columns(sheet, REQUIRED_COLUMNS)
    return coerce_clocks(conformed).withColumns(
        {"game_id": col("game_id").cast("string"), "color": side_of(col("color"))}
    )


def validate_log_sheet(sheet: DataFrame) -> DataFrame:
    """Return typed rows with invalid clock counts, flagging those usable for player names or game durations."""
    conformed = conform_columns(sheet, REQUIRED_COLUMNS)

    def count_non_null_clocks(columns: Sequence[str]) -> Column:
        return sum(
            (col(name).isNotNull().cast("int") for name in CLOCKS if name in columns),
            lit(0),
        )

    has_game_id = col("game_id").isNotNull()
    return clean_log_sheet(
        conformed.withColumn("_written", count_non_null_clocks(conformed.columns))
    ).select(
        *get_order_columns(conformed),
        "game_id",
        "player",
        col("color").alias("side"),
        *CLOCKS,
        (col("_written") - count_non_null_clocks(CLOCKS)).alias("n_bad_clocks"),
        (has_game_id & col("player").isNotNull() & col("color").isNotNull()).alias(
            "names_player"
        ),
        (has_game_id & (count_non_null_clocks(CLOCKS) == len(CLOCKS))).alias(
            "times_game"
        ),
    )


def select_result_columns(results: DataFrame) -> DataFrame:
    """Select ``game_id`` and the first column matching each ``RESULT_COLUMNS`` keyword, or null if none does."""
    conformed = conform_columns(results, ["game_id"])
    columns = [col("game_id").cast("string")]
    for target, keyword in RESULT_COLUMNS.items():
        source = next(
            (col(f"`{name}`") for name in conformed.columns if keyword in name),
            lit(None),
        )
        value = (
            source.try_cast("decimal(38,0)").try_cast("bigint")
            if keyword == "move"
            else source.cast("string")
        )
        columns.append(value.alias(target))
    return conformed.select(columns)
