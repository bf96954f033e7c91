"""Detect skewed keys and salt joins on them to avoid overloading a single task.

Skew is estimated from a small sample. The sample only affects how work is partitioned: results are the same
regardless of which keys it flags.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from plyflow.scratch import materialize_and_measure

# Sample at most one row in this many, so small inputs are never split.
BLOCK_ROWS_SETTING = "spark.plyflow.minBlockRows"
DEFAULT_BLOCK_ROWS = 2048
# Stored rows rarely compress to less than this.
MIN_ROW_BYTES = 8

SAMPLES_PER_TASK = 32
# A group is skewed if it has at least half of one task's share of the sample.
SKEW_THRESHOLD_SAMPLES = SAMPLES_PER_TASK // 2

MAX_BROADCAST_BYTES = 64 * 2**20

SALT_COLUMN = "_salt"
_SALTS = "_salts"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to one number. Collisions are harmless: those groups get the same skew handling."""
    return xxhash64(lit(0), *[col(f"`{key}`") for key in keys])


@dataclass(frozen=True)
class SkewedGroups:
    """A materialized sample of the rows in a table's skewed groups.

    Each sampled row has its group's ``key_hash`` and ``weight`` (sample count), its sort key ``place`` and its
    ``rank`` among the group's samples. The sample is capped at about ``SAMPLES_PER_TASK`` rows per shuffle
    partition regardless of table size, which bounds every broadcast derived from it.
    """

    samples: DataFrame | None = None
    greatest_weight: int = 0

    def __bool__(self) -> bool:
        return self.samples is not None

    def _with_salts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the number of salt buckets for each row's key: its weight if skewed, otherwise 1."""
        if not self:
            return df.withColumn(_SALTS, lit(1))
        weights = (
            self.samples.filter(col("rank") == 1)
            .select("key_hash", "weight")
            .toDF("_heavy", _SALTS)
        )
        with_weights = df.join(
            broadcast(weights), key_hash(keys) == col("_heavy"), "left"
        )
        return with_weights.withColumn(_SALTS, coalesce(_SALTS, lit(1))).drop("_heavy")

    def mark(self, df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
        """Add a boolean column that flags rows in skewed groups."""
        return (
            self._with_salts(df, keys)
            .withColumn(output_col, col(_SALTS) > 1)
            .drop(_SALTS)
        )

    def scatter(
        self, df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add a salt column. It is hash-based, so partitioning stays deterministic across task retries."""
        salt = pmod(xxhash64(*spread_by), _SALTS).cast("int")
        return self._with_salts(df, keys).withColumn(SALT_COLUMN, salt).drop(_SALTS)

    def replicate(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate rows with skewed keys once per salt value; other rows appear once."""
        return self._with_salts(lookup, keys).withColumn(
            SALT_COLUMN, explode(sequence(lit(0), col(_SALTS) - 1))
        )


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def find_heavy_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewedGroups:
    """Detect skewed groups from a uniform sample, reading only the key and sort columns.

    The sample size scales with the number of shuffle partitions. This counts and samples ``df``, so pass a
    materialized DataFrame or a cheap projection of one. Inputs too small to hold a skewed group are not read.
    """
    conf = df.sparkSession.conf
    block_rows = int(conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    target_samples = SAMPLES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    n_rows = _estimated_bytes(df) // MIN_ROW_BYTES
    if n_rows > target_samples * block_rows:
        n_rows = df.count()
    if n_rows < SKEW_THRESHOLD_SAMPLES * block_rows:
        return SkewedGroups()
    key_window = Window.partitionBy("key_hash")
    samples, metrics = materialize_and_measure(
        df.select(
            key_hash(keys).alias("key_hash"),
            struct(*order_by or [lit(0)]).alias("place"),
        )
        .sample(min(1 / block_rows, target_samples / n_rows), seed=1)
        .withColumn("weight", count("*").over(key_window).cast("int"))
        .withColumn("rank", row_number().over(key_window.orderBy("place")))
        .filter(col("weight") >= SKEW_THRESHOLD_SAMPLES),
        weight=F.max("weight"),
    )
    return (
        SkewedGroups(samples, metrics["weight"])
        if metrics["weight"]
        else SkewedGroups()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    heavy: SkewedGroups | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` with few rows per non-null key.

    Rows with a skewed key are distributed across tasks by their ``spread_by`` columns. Adaptive query execution
    isn't enough: it skips skew handling when the lookup is an aggregate or the preserved side of the join.
    Pass ``heavy`` if the skewed groups are already known, or cheaper to detect from another table.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be of type {how!r}")
    if heavy is None:
        heavy = find_heavy_groups(df, keys)
    if not heavy:
        return df.join(lookup, list(keys), how)
    salted = heavy.scatter(df, keys, spread_by).withColumn("_matched", lit(True))
    joined = salted.join(heavy.replicate(lookup, keys), [*keys, SALT_COLUMN], how)
    if how == "right":
        # A skewed key always has rows on the left, so its unmatched replicas are only salting artifacts.
        joined = joined.filter(col("_matched").isNotNull() | (col(_SALTS) == 1))
    return joined.drop(SALT_COLUMN, _SALTS, "_matched")


@dataclass(frozen=True)
class MaterializedKeys:
    """Distinct keys and their size, materialized for reuse. ``n_complete`` counts the keys with no null fields."""

    rows: DataFrame
    n_complete: int
    n_bytes: int


def materialize_keys(keys: DataFrame) -> MaterializedKeys:
    """Deduplicate and materialize ``keys``."""
    distinct_keys, metrics = materialize_and_measure(
        keys.distinct(),
        n_complete=call_function("count", *keys.columns),
        n_bytes=F.sum(octet_length(to_json(struct(*keys.columns)))),
    )
    return MaterializedKeys(
        distinct_keys, metrics["n_complete"], metrics["n_bytes"] or 0
    )


def filter_by_keys(df: DataFrame, keys: DataFrame | MaterializedKeys) -> DataFrame:
    """Semi-join ``df`` to ``keys``. Small key sets are broadcast to avoid shuffling ``df``."""
    if not isinstance(keys, MaterializedKeys):
        keys = materialize_keys(keys)
    if keys.n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(keys.rows), keys.rows.columns, "left_semi")
    return salted_join(
        df, keys.rows, keys.rows.columns, spread_by=df.columns, how="left_semi"
    )
