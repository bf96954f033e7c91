"""Player graphs as edge lists, and the joins shared by iterative graph algorithms.

Each edge has a ``source`` and a ``target``. Node state has one row per ``player`` and is checkpointed to
shared storage after each iteration, so losing an executor reruns at most one iteration's tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from plyflow.functions.chess import COLORS, by_color
from plyflow.operators.exports import get_head_to_head_games
from plyflow.operators.skew import (
    SALT_COLUMN,
    SkewedGroups,
    find_heavy_groups,
    salted_join,
)
from plyflow.scratch import materialize

LINKS_PER_TASK = 20_000


def build_matchup_edges(records: DataFrame) -> DataFrame:
    """Aggregate decisive games into edges in both directions, each with the source's ``wins`` and ``losses``."""
    white = col("white_player")
    black = col("black_player")
    outcome = col("outcome")
    winner = by_color(outcome, white, black)
    loser = by_color(outcome, black, white)
    edge_pair = array(
        struct(winner.alias("source"), loser.alias("target"), lit(True).alias("won")),
        struct(loser.alias("source"), winner.alias("target"), lit(False).alias("won")),
    )
    return materialize(
        get_head_to_head_games(records)
        .filter(outcome.isin(*COLORS))
        .select(inline(edge_pair))
        .groupBy("source", "target")
        .agg(count_if("won").alias("wins"), count_if(~col("won")).alias("losses"))
    )


def win_loss_totals(matchups: DataFrame) -> DataFrame:
    """Return each player's total ``wins`` and ``losses``."""
    return matchups.groupBy(col("source").alias("player")).agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )


@contextmanager
def sender(links: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache the edges once, and yield a function that joins source node state onto them.

    Edges of high-degree players are salted across several partitions to mitigate skew.
    """
    skewed = find_heavy_groups(links, ["source"])
    # AQE doesn't coalesce cached partitions, so use fewer partitions up front for small graphs.
    max_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(links.count() // LINKS_PER_TASK + 1, max_partitions)
    keys = ["source", SALT_COLUMN]
    salted = (
        skewed.scatter(links, ["source"], ["target"])
        .repartition(n_partitions, *keys)
        .sortWithinPartitions(keys)
    )

    def join_source_state(state: DataFrame) -> DataFrame:
        return salted.join(
            skewed.replicate(state.withColumnRenamed("player", "source"), ["source"]),
            keys,
        )

    salted.persist()
    try:
        yield join_source_state
    finally:
        salted.unpersist()


def join_endpoint_values(
    links: DataFrame,
    state: DataFrame,
    value_col: str,
    skewed: SkewedGroups | None = None,
) -> DataFrame:
    """Add ``source_<value_col>`` and ``target_<value_col>`` to the edges, which must exist in both directions."""
    if skewed is None:
        skewed = find_heavy_groups(links, ["source"])
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        lookup = state.select(
            col("player").alias(endpoint),
            col(value_col).alias(f"{endpoint}_{value_col}"),
        )
        links = salted_join(
            links,
            lookup,
            [endpoint],
            spread_by=[other_endpoint],
            how="left",
            heavy=skewed,
        )
    return links


def resolve_final_groups(mappings: list[DataFrame]) -> DataFrame:
    """Compose mappings to get each player's final ``group``. Each mapping's groups are the next one's players."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = salted_join(
            mapping,
            resolved.toDF("group", "_final"),
            ["group"],
            spread_by=["player"],
            how="left",
        )
        resolved = joined.select("player", coalesce("_final", "group").alias("group"))
    return resolved


def label_groups(members: DataFrame, label_col: str) -> DataFrame:
    """Replace ``group`` with ``label_col``, the group's minimum player name, and add the group size."""
    members = materialize(members)
    groups = members.groupBy("group").agg(
        F.min("player").alias(label_col), count("*").alias(f"{label_col}_size")
    )
    return salted_join(members, groups, ["group"], spread_by=["player"]).drop("group")
