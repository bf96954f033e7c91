"""Connected components (pools) and community detection on the opponent graph."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plyflow.models.links import (
    resolve_final_groups,
    label_groups,
    sender,
    join_endpoint_values,
)
from plyflow.operators.exports import (
    unpivot_players,
    current_games,
    player_name_columns,
)
from plyflow.operators.skew import salted_join
from plyflow.scratch import Iteration, materialize, materialize_and_measure


def _build_opponent_edges(records: DataFrame) -> DataFrame:
    """Count games per player pair, in both directions. An unnamed opponent produces a zero-weight self-loop."""
    player_games = unpivot_players(current_games(records, *player_name_columns()))
    return player_games.groupBy(
        col("player").alias("source"), coalesce("opponent", "player").alias("target")
    ).agg(count_if(col("opponent") != col("player")).alias("games"))


def _contract_graph(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Contract each group into a single node. Edges within a group become a self-loop."""
    return (
        join_endpoint_values(edges, mapping, "group")
        .groupBy(
            col("source_group").alias("source"), col("target_group").alias("target")
        )
        .agg(F.sum("games").alias("games"))
    )


def find_opponent_components(records: DataFrame) -> DataFrame:
    """Return each player's ``pool``: their connected component in the opponent graph.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node with the
    smallest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so the
    number of iterations is logarithmic regardless of the graph's diameter.
    """
    checkpoints = Iteration()
    edges, metrics = checkpoints.advance(
        _build_opponent_edges(records), links=F.count("*")
    )
    mappings = []
    while metrics["links"] or not mappings:
        seed = lit(len(mappings))
        hashed = [
            struct(xxhash64(seed, endpoint), col(endpoint).alias("name"))
            for endpoint in ("source", "target")
        ]
        mapping = edges.groupBy(col("source").alias("player")).agg(
            F.min(least(*hashed))["name"].alias("group")
        )
        mappings.append(materialize(mapping))
        remaining_edges = _contract_graph(edges, mappings[-1]).filter(
            col("source") != col("target")
        )
        edges, metrics = checkpoints.advance(remaining_edges, links=F.count("*"))
    return label_groups(resolve_final_groups(mappings), "pool")


def _find_best_communities(candidates: DataFrame, penalty: float) -> DataFrame:
    """Return each node's current (``own``) and ``best`` community, scored by ``surplus`` games over expected."""
    degree, is_own = col("degree"), col("is_own")
    expected_games = (
        penalty * degree * (col("volume") - when(is_own, degree).otherwise(0))
    )
    sort_key = struct(
        (col("games") - expected_games).alias("surplus"), is_own, "volume", "group"
    )
    return (
        candidates.groupBy("target", "degree", "group", "volume")
        .agg(
            F.sum("games").alias("games"),
            bool_or(col("source") == col("target")).alias("is_own"),
        )
        .groupBy(col("target").alias("player"), "degree")
        .agg(F.max(sort_key).alias("best"), F.max(when(is_own, sort_key)).alias("own"))
    )


def _move_nodes(
    edges: DataFrame, penalty: float, min_gain: float, start: DataFrame | None = None
) -> DataFrame | None:
    """Run Louvain local moving until the remaining gain is at most ``min_gain``. Return None if no node moved.

    Nodes begin as singletons, or in their ``start`` communities. The surpluses sum to the modularity, up to a
    constant. Simultaneous moves can cancel each other's gains, so only a random fraction of nodes moves per sweep.
    If the modularity doesn't improve, the sweep is rolled back and retried, with a smaller fraction if it fell.
    """
    degrees = materialize(edges.groupBy("target").agg(F.sum("games").alias("degree")))
    # Zero-weight self-loops make each node's current community a candidate alongside those of its neighbours.
    self_loops = degrees.withColumns({"source": col("target"), "games": lit(0)})
    neighbor_edges = salted_join(
        edges.filter(col("source") != col("target")), degrees, ["target"], ["source"]
    )
    state = degrees.select(
        col("target").alias("player"), "degree", col("target").alias("group")
    )
    if start is not None:
        state = state.drop("group").join(start, "player")
    own, best = col("own"), col("best")
    checkpoints = Iteration(keep=2)
    move_fraction = 0.5
    best_score = -math.inf
    n_accepted = 0
    with sender(neighbor_edges.unionByName(self_loops)) as join_source_state:
        for sweep in count():
            volumes = state.groupBy("group").agg(F.sum("degree").alias("volume"))
            groups = salted_join(
                state.select("player", "group"),
                volumes,
                ["group"],
                spread_by=["player"],
            )
            proposed, metrics = checkpoints.advance(
                _find_best_communities(join_source_state(groups), penalty),
                own=_deterministic_sum(own["surplus"]),
                best=_deterministic_sum(best["surplus"]),
            )
            if metrics["own"] > best_score:
                accepted, best_score, remaining_gain = (
                    proposed,
                    metrics["own"],
                    float(metrics["best"] - metrics["own"]),
                )
                move_fraction, n_accepted = (
                    min(1.5 * move_fraction, 0.75),
                    n_accepted + 1,
                )
            else:
                checkpoints.step_back()
                move_fraction = (
                    move_fraction / 2
                    if metrics["own"] < best_score
                    else min(1.5 * move_fraction, 0.75)
                )
            if remaining_gain <= min_gain:
                return (
                    accepted.select("player", "own.group") if n_accepted > 1 else None
                )
            is_sampled = (
                pmod(xxhash64(lit(sweep), "player"), 2**30) < move_fraction * 2**30
            )
            state = accepted.withColumn(
                "group", when(is_sampled, best["group"]).otherwise(own["group"])
            )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result doesn't depend on row order."""
    return F.sum(value.cast("decimal(28,12)"))


def detect_player_communities(
    records: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Return each player's community, labelled by its minimum player name, and their intra-community game count.

    Uses the Louvain method (Blondel et al., 2008): each level assigns nodes to communities and contracts the
    graph, and a final refinement pass moves individual players. Iteration stops when all remaining moves
    combined would add at most ``tolerance`` to the modularity. A higher ``resolution`` gives smaller communities.
    A community never spans two connected components.
    """
    player_edges, metrics = materialize_and_measure(
        _build_opponent_edges(records), games=F.sum("games")
    )
    penalty = resolution / (metrics["games"] or 1)
    min_gain = tolerance * (metrics["games"] or 0)
    edges, mappings = player_edges, []
    while (
        metrics["games"]
        and (mapping := _move_nodes(edges, penalty, min_gain)) is not None
    ):
        mappings.append(mapping)
        edges = materialize(_contract_graph(edges, mapping))
    if len(mappings) > 1:
        resolved = materialize(resolve_final_groups(mappings))
        mappings = [
            _move_nodes(player_edges, penalty, min_gain, start=resolved) or resolved
        ]
    singletons = player_edges.select(
        col("source").alias("player"), col("source").alias("group")
    ).distinct()
    members = materialize(
        label_groups(resolve_final_groups(mappings or [singletons]), "community")
    )

    is_internal = col("source_community") == col("target_community")
    game_counts = (
        join_endpoint_values(player_edges, members, "community")
        .groupBy(col("source").alias("player"))
        .agg(
            F.sum("games").alias("games"),
            F.sum(col("games") * is_internal.cast("int")).alias("games_inside"),
        )
    )
    return members.join(game_counts, "player")
