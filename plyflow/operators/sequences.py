"""Row numbering, as-of joins, sessionization and exact medians built on the block-wise ``scan``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from plyflow.functions.dates import seconds_between
from plyflow.operators.ordered import (
    PrecedingMax,
    ForwardFill,
    ReverseRunningTotal,
    RowNumber,
    RunningTotal,
    BackwardFill,
    scan,
)
from plyflow.scratch import materialize

SESSION_GAP_SECONDS = 30 * 60


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1. Tied rows get distinct numbers."""
    materialized = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    return scan(
        materialized, [], [*order_by, "_copy"], {output_col: RowNumber()}
    ).select(output_col, *df.columns)


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_order_by: Sequence[str],
) -> DataFrame:
    """Add ``answer`` to each left row: the first right row with the same keys at or after ``left_time_col``.

    ``right_order_by`` lists the right side's time column followed by its tie-breakers. Both sides are unioned
    into one timeline per key, so each left row matches at most one right row.
    """
    value_cols = [name for name in right.columns if name not in keys]
    # Left rows have a null rank, so they sort before right rows with the same timestamp.
    left_events = left.select(
        *keys,
        col(left_time_col).alias("_time"),
        xxhash64(*left.columns).alias("_tie"),
        struct(*left.columns).alias("_request"),
    )
    right_events = right.select(
        *keys,
        col(right_order_by[0]).alias("_time"),
        struct(*right_order_by[1:]).alias("_rank"),
        struct(*value_cols).alias("_answer"),
    )
    timeline = materialize(
        left_events.unionByName(right_events, allowMissingColumns=True)
    )
    matched = scan(
        timeline,
        keys,
        ["_time", "_rank", "_tie"],
        {"answer": BackwardFill(col("_answer"))},
    )
    return matched.filter(col("_request").isNotNull()).select("_request.*", "answer")


def assign_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add ``session``, the start time of each interval's session.

    The first ``order_by`` column must be the interval's start. An interval opens a new session if it starts
    more than ``gap_seconds`` after all earlier intervals have ended.
    """
    start = col(order_by[0])
    is_within_gap = seconds_between(col("_busy_until"), start) <= gap_seconds
    return scan(
        materialize(intervals),
        keys,
        order_by,
        {"_busy_until": PrecedingMax(col(end_col))},
        {"session": ForwardFill(when(is_within_gap, None).otherwise(start))},
    ).drop("_busy_until")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Avoids Spark's built-in exact median, which holds all of a group's distinct values in one task's memory.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )
    n = col("_n")
    cum_count = col("_up_to")
    reverse_cum_count = col("_from_here")
    ranked = scan(
        materialize(value_counts),
        keys,
        [value_col],
        {"_up_to": RunningTotal(n), "_from_here": ReverseRunningTotal(n)},
    )
    # A value is in the middle if no more than half of the rows lie on either side of it.
    middle_values = ranked.filter(
        (cum_count - n <= reverse_cum_count) & (reverse_cum_count - n <= cum_count)
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(value_col))
