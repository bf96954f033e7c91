"""Cluster players by game length, remaining clock time and rating."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from plyflow.functions.clocks import mover_clock
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.scratch import materialize_and_measure
from plyflow.session import run_concurrently

FEATURE_COLUMNS = ("moves_per_game", "log_clock", "avg_rating")


def compute_player_features(log: DataFrame) -> DataFrame:
    """Compute each player's three clustering features from their complete move rows."""
    return (
        drop_incomplete_rows(log, "game_id", "player", "rating", "last_move")
        .filter(mover_clock() >= 0)
        .groupBy("player")
        .agg(
            (count("*") / count_distinct("game_id")).alias("moves_per_game"),
            avg(log1p(mover_clock())).alias("log_clock"),
            avg("rating").alias("avg_rating"),
        )
    )


def cluster_players(
    log: DataFrame, n_clusters: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Return each player's features and ``cluster``, using the lowest-cost k-means fit on standardised features."""
    players, metrics = materialize_and_measure(
        compute_player_features(log),
        players=count("*"),
        **{f"{name}_mean": avg(name) for name in FEATURE_COLUMNS},
        **{f"{name}_deviation": stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    if not metrics["players"]:
        return players.withColumn("cluster", lit(0))
    scaled = [
        (col(name) - metrics[f"{name}_mean"]) / (metrics[f"{name}_deviation"] or 1.0)
        for name in FEATURE_COLUMNS
    ]
    features_df = players.withColumn("features", array_to_vector(array(*scaled)))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=15, tol=0.02, predictionCol="cluster")
        for seed in range(n_restarts)
    ]
    models = run_concurrently(
        log.sparkSession,
        *[partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
