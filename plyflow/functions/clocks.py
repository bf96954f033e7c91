"""Column expressions for chess clocks. ``wc`` and ``bc`` are the seconds remaining for white and black."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, rint, struct, when

from plyflow.functions.chess import by_color
from plyflow.functions.text import finite_or_null, is_finite

CLOCKS = ("wc", "bc")


def mover_clock() -> Column:
    """Return the clock of the side that moved in a log row, or null if it is not finite."""
    return finite_or_null(by_color(col("color"), col("wc"), col("bc")))


def clock_reading(order_by: Sequence[str]) -> Column:
    """Return a struct of the sort key and both clocks, or null unless both are finite.

    Its ``min`` and ``max`` over a game are the first and last readings.
    """
    return when(
        is_finite(col("wc")) & is_finite(col("bc")), struct(*order_by, "wc", "bc")
    )


def clock_duration(first: Column, last: Column) -> Column:
    """Return the total seconds elapsed on both clocks between two readings, floored at 0 and ignoring increments."""
    elapsed = first["wc"] + first["bc"] - last["wc"] - last["bc"]
    return when(elapsed <= 0, 0.0).otherwise(elapsed)


def game_duration(order_by: Sequence[str]) -> Column:
    """Aggregate function: return the seconds elapsed between a game's first and last clock readings."""
    reading = clock_reading(order_by)
    return clock_duration(F.min(reading), F.max(reading))


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``MM:SS``, rounding half to even. Minutes are not capped, and nulls are preserved."""
    rounded = rint(seconds)
    remainder = rounded % 60
    return when(
        is_finite(seconds),
        format_string("%02.0f:%02.0f", (rounded - remainder) / 60, remainder),
    )
