"""Skew-tolerant window functions.

A standard window processes each group in a single task, and one feed, game or player can account for a
third of all rows. ``scan`` splits skewed groups into blocks of consecutive rows, evaluates the window within
each block, and propagates state between blocks through one summary row per block. Other groups use a
standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from plyflow.operators.skew import SkewedGroups, find_heavy_groups, key_hash
from plyflow.scratch import materialize

_BLOCK = "_block"
_IS_SKEWED = "_is_heavy"
# Number of block id bits resolved by each node in the search tree of block boundaries.
_NODE_BITS = 6


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Fold(ABC):
    """A window function that can be computed block by block."""

    # Whether the fold's windows are sorted in descending order.
    descending = False

    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def within(self, block: WindowSpec) -> Column:
        """Compute each row's local state, using only the rows in its block."""

    def summary(self, local_state: Column, position: Column) -> Column:
        """Aggregate a block into the summary used by other blocks. Defaults to the state at its last row."""
        return max_by(local_state, position)

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the state carried into a block from the summaries of the other blocks in its group."""

    def combine(self, carried_state: Column, local_state: Column) -> Column:
        """Merge the carried and local states into each row's group-wide state."""
        return coalesce(local_state, carried_state)

    def result(self, state: Column) -> Column:
        """Extract the output value from the state."""
        return state


class ForwardFill(Fold):
    """The last non-null value up to and including the current row."""

    def within(self, block):
        return last(self.value, ignorenulls=True).over(_through_current_row(block))

    def summary(self, local_state, position):
        return max_by(self.value, when(self.value.isNotNull(), position))

    def carry(self, summary, summary_window):
        return last(summary, ignorenulls=True).over(_before_current_row(summary_window))


class BackwardFill(ForwardFill):
    """The first non-null value at or after the current row."""

    descending = True

    def summary(self, local_state, position):
        return min_by(self.value, when(self.value.isNotNull(), position))


class Lag(Fold):
    """A struct of the given columns from the previous row; null for the group's first row."""

    def __init__(self, *columns: Column | str):
        super().__init__(struct(*columns))

    def within(self, block):
        return self.carry(self.value, block)

    def summary(self, local_state, position):
        return max_by(self.value, position)

    def carry(self, summary, summary_window):
        return lag(summary).over(summary_window)


class Lead(Lag):
    """A struct of the given columns from the next row; null for the group's last row."""

    def summary(self, local_state, position):
        return min_by(self.value, position)

    def carry(self, summary, summary_window):
        return lead(summary).over(summary_window)


class PrecedingMax(Fold):
    """The maximum value over all preceding rows."""

    def within(self, block):
        return self.carry(self.value, block)

    def summary(self, local_state, position):
        return F.max(self.value)

    def carry(self, summary, summary_window):
        return F.max(summary).over(_before_current_row(summary_window))

    def combine(self, carried_state, local_state):
        return greatest(carried_state, local_state)


class RunningTotal(Fold):
    """The cumulative sum of an integer, or cumulative count of a condition, including the current row."""

    def __init__(self, value: Column):
        super().__init__(coalesce(value.cast("bigint"), lit(0)))

    def within(self, block):
        return F.sum(self.value).over(_through_current_row(block))

    def summary(self, local_state, position):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(_before_current_row(summary_window))

    def combine(self, carried_state, local_state):
        return coalesce(carried_state, lit(0)) + local_state


class ReverseRunningTotal(RunningTotal):
    """Like ``RunningTotal``, but from the current row to the end of the group."""

    descending = True


class GroupTotal(RunningTotal):
    """Like ``RunningTotal``, but over the whole group."""

    def within(self, block):
        return self.carry(self.value, block)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def combine(self, carried_state, local_state):
        return coalesce(carried_state, local_state)


class RowNumber(RunningTotal):
    """The one-based row number within the group."""

    def __init__(self):
        super().__init__(lit(1))


class RunningTotalWithReset(Fold):
    """Like ``RunningTotal``, but starts a new total at each row where ``restart`` is true."""

    def __init__(self, value: Column, restart: Column):
        super().__init__(coalesce(value.cast("bigint"), lit(0)))
        self.restart = restart

    def within(self, block):
        total = F.sum(self.value).over(_through_current_row(block))
        offset = last(when(self.restart, total - self.value), ignorenulls=True).over(
            _through_current_row(block)
        )
        total_since_reset = total - coalesce(offset, lit(0))
        return struct(
            offset.isNotNull().alias("restarted"), total_since_reset.alias("total")
        )

    def carry(self, summary, summary_window):
        return lag(
            RunningTotalWithReset(summary["total"], summary["restarted"]).within(
                summary_window
            )
        ).over(summary_window)

    def combine(self, carried_state, local_state):
        carried_total = coalesce(
            when(~local_state["restarted"], carried_state["total"]), lit(0)
        )
        return struct((carried_total + local_state["total"]).alias("total"))

    def result(self, state):
        return state["total"]


class TrailingValues(Fold):
    """An array of the values in a sliding window of up to ``length`` rows ending at the current row, including nulls."""

    def __init__(self, value: Column, length: int):
        super().__init__(array(value))
        self.length = length

    def _tail(self, values: Column) -> Column:
        return reverse(F.slice(reverse(values), 1, self.length))

    def within(self, block):
        return flatten(
            collect_list(self.value).over(block.rowsBetween(1 - self.length, 0))
        )

    def carry(self, summary, summary_window):
        return self._tail(
            flatten(
                collect_list(summary).over(summary_window.rowsBetween(-self.length, -1))
            )
        )

    def combine(self, carried_state, local_state):
        return coalesce(self._tail(concat(carried_state, local_state)), local_state)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, Fold],
    like: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add one column per fold, partitioning by ``keys`` and sorting by ``order_by`` in ascending order.

    ``order_by`` must be unique within a group. Empty ``keys`` treats all rows as one group. Each pass may
    reference columns from earlier passes. Block boundaries are sampled eagerly from ``like``, a DataFrame
    with the same key and sort columns that is cheap to read. It defaults to ``df``.

    Apart from sampling, ``df`` is evaluated once and all passes share one shuffle. If any group is skewed,
    all rows are also materialised, and each additional pass shuffles and materialises the skewed groups again,
    so drop unused columns first. Set ``stored`` to make the result cheap to reread even when there is no skew.
    """
    skewed_groups = find_heavy_groups(df if like is None else like, keys, order_by)
    if not skewed_groups or not passes:
        df = _scan_with_windows(df, keys, order_by, passes)
        return materialize(df) if stored else df

    first_pass, *later_passes = passes
    df = skewed_groups.mark(
        _assign_block_ids(df, keys, order_by, skewed_groups), keys, _IS_SKEWED
    )
    df = _scan_blocks(df, keys, order_by, first_pass, ahead=later_passes)
    if later_passes:
        aliases = {name: f"_ahead_{name}" for folds in later_passes for name in folds}
        unskewed_df = df.filter(~col(_IS_SKEWED)).withColumns(
            {name: col(alias) for name, alias in aliases.items()}
        )
        df = df.filter(col(_IS_SKEWED)).drop(*aliases.values())
        for folds in later_passes:
            df = _scan_blocks(df, keys, order_by, folds)
        df = df.unionByName(unskewed_df.drop(*aliases.values()))
    return df.drop(_BLOCK, _IS_SKEWED)


def _scan_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    passes: Sequence[Mapping[str, Fold]],
) -> DataFrame:
    """Evaluate the passes as standard window functions, without skew handling."""
    for folds in passes:
        df = df.withColumns(
            {
                name: fold.result(fold.within(_window(fold, keys, order_by)))
                for name, fold in folds.items()
            }
        )
    return df


def _window(fold: Fold, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if fold.descending else asc, order_by)
    )


def _optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a generator, which prevents optimizer inlining and starts a new codegen method."""
    return explode(array(value))


def _assign_block_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], heavy: SkewedGroups
) -> DataFrame:
    """Assign each row a block id: the count of its group's samples at or before it, or 0 in unskewed groups.

    The samples form a search tree. At each level, a join looks up the row's node, and a binary search within
    the node yields the next bits of the id. Each bit uses a separate projection because projections are compiled
    and a loop is not. Without barriers, the optimizer would collapse them into code too large for the JIT.
    """
    block_id = col(_BLOCK)
    rank = col("rank")
    child_index = col("_passed")
    df = df.withColumn("_place", _optimizer_barrier(struct(*order_by))).withColumn(
        _BLOCK, lit(0)
    )
    num_bits = heavy.greatest_weight.bit_length()
    for shift in reversed(range(0, num_bits, _NODE_BITS)):
        nodes_df = (
            heavy.samples.filter(
                (rank % 2**shift == 0) & (rank % 2 ** (shift + _NODE_BITS) != 0)
            )
            .groupBy(
                col("key_hash").alias("_group"),
                shiftright(rank, shift + _NODE_BITS).alias("_node"),
            )
            .agg(sort_array(collect_list("place")).alias("_cuts"))
        )
        df = df.join(
            broadcast(nodes_df),
            (key_hash(keys) == col("_group")) & (block_id == col("_node")),
            "left",
        )
        df = df.withColumn("_passed", lit(0))
        for bit in reversed(range(min(_NODE_BITS, num_bits - shift))):
            at_or_after_boundary = get("_cuts", child_index + (2**bit - 1)) <= col(
                "_place"
            )
            df = df.withColumn(
                "_passed", child_index + when(at_or_after_boundary, 2**bit).otherwise(0)
            )
        df = df.withColumn(
            _BLOCK, _optimizer_barrier(shiftleft(block_id, _NODE_BITS) + child_index)
        )
        df = df.drop("_group", "_node", "_cuts", "_passed")
    return df.drop("_place")


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    ahead: Sequence[Mapping[str, Fold]] = (),
) -> DataFrame:
    """Run one pass: compute local state per block, summarise the skewed groups' blocks, and merge in carried state.

    An unskewed group is a single block, so the passes in ``ahead`` are also precomputed for it as ``_ahead_<name>``.
    """
    local_exprs = {}
    summary_exprs = []
    carry_exprs = {}
    result_exprs = {}
    for name, fold in folds.items():
        local_name = f"_within_{name}"
        carried_name = f"_carried_{name}"
        local_exprs[local_name] = fold.within(_window(fold, [*keys, _BLOCK], order_by))
        summary_exprs.append(
            fold.summary(col(local_name), struct(*order_by)).alias(name)
        )
        carry_exprs[carried_name] = fold.carry(col(name), _window(fold, keys, [_BLOCK]))
        result_exprs[name] = fold.result(
            fold.combine(col(carried_name), col(local_name))
        )

    local_df = df.withColumns(local_exprs)
    if ahead:
        ahead_names = [name for later_pass in ahead for name in later_pass]
        # Back up input columns that a fold overwrites, since the skewed groups may still need them.
        backups = {
            name: f"_input_{name}"
            for name in (*folds, *ahead_names)
            if name in df.columns
        }
        local_df = local_df.withColumns(
            {backup: col(name) for name, backup in backups.items()}
        )
        local_df = local_df.withColumns(
            {name: fold.result(col(f"_within_{name}")) for name, fold in folds.items()}
        )
        local_df = (
            _scan_with_windows(local_df, [*keys, _BLOCK], order_by, ahead)
            .withColumns({f"_ahead_{name}": col(name) for name in ahead_names})
            .withColumns({name: col(backup) for name, backup in backups.items()})
            .drop(*[backups.get(name, name) for name in (*folds, *ahead_names)])
        )

    block_key = struct(*keys, _BLOCK)
    local_df = materialize(local_df)
    # The materialised rows are sorted by group, so this filter skips the data pages of unskewed groups.
    summary_df = (
        local_df.filter(col(_IS_SKEWED)).groupBy(*keys, _BLOCK).agg(*summary_exprs)
    )
    carry_df = summary_df.withColumns(carry_exprs).select(
        block_key.alias("_to"), *carry_exprs
    )
    # There is one row per block of a skewed group, so the broadcast is bounded by the sample size.
    joined_df = local_df.join(broadcast(carry_df), block_key == col("_to"), "left")
    return joined_df.withColumns(result_exprs).drop("_to", *local_exprs, *carry_exprs)
