"""Order-aware aggregates. They support partial aggregation, so each task shuffles only one row per group."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from plyflow.schemas import FEED_ORDER


def value_with_sort_key(col_name: str, order_by: Sequence[str] = FEED_ORDER) -> Column:
    """Wrap a non-null value in a struct with its sort key first, so that ``max`` selects the last value."""
    return when(
        col(col_name).isNotNull(), struct(*order_by, col(col_name).alias("value"))
    )


def last_non_null(col_name: str, order_by: Sequence[str] = FEED_ORDER) -> Column:
    """Aggregate function: return the column's last non-null value in the given order."""
    return F.max(value_with_sort_key(col_name, order_by))["value"]
