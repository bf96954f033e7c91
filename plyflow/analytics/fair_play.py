"""Rank players by unusually fast or uniform move times. A high rank warrants review but does not prove cheating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    log2,
    min_by,
    percentile_approx,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from plyflow.analytics.players import clock_use
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.sequences import add_row_numbers
from plyflow.operators.skew import salted_join
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize_and_measure

# Number of timed moves at which a player's game gets a weight of 0.5.
HALF_GAME_MOVES = 10
# Each time control's baseline is shrunk toward the pooled baseline, with a prior weight of this many games.
POOLED_GAMES = 5
# Clip each game's z-score to this many standard deviations, since its log may be corrupt.
MAX_DEVIATION = 4.0
# Half of the clocks' one-second resolution, added to avoid log(0).
CLOCK_NOISE = 0.5


def _player_game_clock_features(move_log: DataFrame) -> DataFrame:
    """Compute the time control, log mean think time and log relative spread for each player and game.

    The move log has no time control, so it is inferred from the clocks. The base is the first clock in 30-second
    units. The increment is the time gained at the 10th percentile of clock usage, bucketed on a log2 scale.
    """
    clock_used = col("clock_used")
    p10 = col("deciles")[0]
    p90 = col("deciles")[2]
    increment = greatest(-p10, lit(0.0))
    median_think_time = greatest(col("deciles")[1] + increment, lit(0.0)) + CLOCK_NOISE
    mean_think_time = greatest(col("mean_used") + increment, lit(0.0))
    return (
        drop_incomplete_rows(clock_use(move_log), "player", "clock_used")
        .groupBy("player", "game_id")
        .agg(
            count("*").alias("n_moves"),
            min_by(col("clock_left") + clock_used, struct(*FEED_ORDER)).alias(
                "first_clock"
            ),
            avg(clock_used).alias("mean_used"),
            percentile_approx(clock_used, [0.1, 0.5, 0.9]).alias("deciles"),
        )
        .select(
            "player",
            "game_id",
            "n_moves",
            (col("n_moves") / (col("n_moves") + HALF_GAME_MOVES)).alias("weight"),
            rint(col("first_clock") / 30).alias("base"),
            floor(log2(1 + increment)).alias("increment"),
            mean_think_time.alias("think_sec"),
            log(mean_think_time + CLOCK_NOISE).alias("pace"),
            log((p90 - p10 + CLOCK_NOISE) / median_think_time).alias("spread"),
        )
    )


def _weighted_moments() -> dict[str, Column]:
    """Return the weighted-sum aggregates needed for the mean and variance of ``pace`` and ``spread``."""
    terms = {
        f"{name}_{power}": col(name) ** power
        for name in ("pace", "spread")
        for power in (1, 2)
    }
    return {
        name: F.sum(col("weight") * expr)
        for name, expr in (terms | {"games": lit(1)}).items()
    }


def _z_score_below_baseline(feature: str, pooled_moments: dict) -> Column:
    """Aggregate a player's games into a weighted mean z-score, positive when below the time-control baselines."""
    prior_scale = POOLED_GAMES / (pooled_moments["games"] or 1)
    baseline_mean, second_moment = (
        (col(name) + prior_scale * (pooled_moments[name] or 0))
        / (col("games") + POOLED_GAMES)
        for name in (f"{feature}_1", f"{feature}_2")
    )
    z_score = (baseline_mean - col(feature)) / sqrt(
        greatest(second_moment - baseline_mean**2, lit(1e-6))
    )
    clipped_z_score = greatest(least(z_score, lit(MAX_DEVIATION)), lit(-MAX_DEVIATION))
    return F.sum(col("weight") * clipped_z_score) / F.sum("weight")


def _player_variance_share(col_name: str) -> Column:
    """Return an aggregate for the between-player share of a score's variance, which doesn't average out over games."""
    sampling_variance = when(col("evidence") > 1, 1 / col("evidence"))
    share = try_divide(
        F.sum(col(col_name) ** 2 - sampling_variance), F.sum(1 - sampling_variance)
    )
    return least(greatest(share, lit(0.0)), lit(1.0))


def score_clock_anomalies(move_log: DataFrame) -> DataFrame:
    """Rank all players with at least one timed move by ``anomaly_score``.

    ``speed_score`` and ``evenness_score`` measure, in standard deviations, how much faster and more uniformly
    the player moves than others with as many games at the same time controls. The anomaly score is the Euclidean
    norm of their positive parts. Short games are down-weighted, so small samples score near 0.
    """
    time_control_keys = ["base", "increment"]
    features, pooled_moments = materialize_and_measure(
        _player_game_clock_features(move_log), **_weighted_moments()
    )
    baselines = features.groupBy(time_control_keys).agg(
        *[expr.alias(name) for name, expr in _weighted_moments().items()]
    )
    player_stats, variance_shares = materialize_and_measure(
        salted_join(
            features, baselines, time_control_keys, spread_by=["player", "game_id"]
        )
        .groupBy("player")
        .agg(
            count("*").alias("n_games"),
            F.sum("n_moves").alias("n_moves"),
            F.sum("weight").alias("evidence"),
            (F.sum(col("think_sec") * col("n_moves")) / F.sum("n_moves")).alias(
                "avg_think_sec"
            ),
            _z_score_below_baseline("pace", pooled_moments).alias("speed_score"),
            _z_score_below_baseline("spread", pooled_moments).alias("evenness_score"),
        ),
        **{
            name: _player_variance_share(name)
            for name in ("speed_score", "evenness_score")
        },
    )
    scored = player_stats.withColumns(
        {
            name: col(name) / sqrt(share + (1 - share) / col("evidence"))
            for name, share in variance_shares.items()
        }
    )
    score = hypot(
        greatest("speed_score", lit(0.0)), greatest("evenness_score", lit(0.0))
    )
    ranked = add_row_numbers(
        scored.withColumns({"anomaly_score": score, "_calm": -score}),
        ["_calm", "player"],
        "place",
    )
    return ranked.drop("_calm", "evidence")
