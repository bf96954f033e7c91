"""Forecast models that train on games before a split date and predict games on or after it."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sort_array,
    tanh,
    to_json,
    when,
)

from plyflow.functions.aggregates import last_non_null, value_with_sort_key
from plyflow.functions.boards import material_lead
from plyflow.functions.chess import COLORS, by_color
from plyflow.functions.clocks import clock_reading
from plyflow.functions.dates import seconds_between
from plyflow.operators.exports import current_games, player_rating_columns
from plyflow.operators.ordered import RunningTotal, scan
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.skew import find_heavy_groups, salted_join
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize, materialize_and_measure

# Predicted probabilities are clipped to stay at least this far from 0 and 1.
MIN_PROBABILITY = 0.005
# Rating differences are capped so that one mistyped rating can't dominate a fit.
MAX_RATING_LEAD = 1000
CUTOFF_MOVES = 40
# Minimum number of training games required to use a group's median.
MIN_GAMES_PER_GROUP = 5


def _day_start(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")


def _white_won(winner: Column) -> Column:
    return by_color(winner, lit(True), lit(False)).alias("white_won")


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _rating_lead() -> Column:
    return _clip(
        col("white_rating").cast("double") - col("black_rating"),
        -MAX_RATING_LEAD,
        MAX_RATING_LEAD,
    )


def fit_win_probability(games: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression on games with a non-null ``white_won`` and return it as a column expression.

    Null features are imputed as 0. Games with identical features and label are aggregated into one weighted row.
    """
    imputed = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    train_df, metrics = materialize_and_measure(
        drop_incomplete_rows(games, "white_won")
        .groupBy(
            array(*imputed).alias("features"),
            col("white_won").cast("double").alias("label"),
        )
        .count(),
        games=F.sum("count"),
        wins=F.sum(col("count") * col("label")),
    )
    n_games = metrics["games"] or 0
    n_wins = metrics["wins"] or 0
    if n_wins in (0, n_games):
        return lit((n_wins + 1) / (n_games + 2))
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / n_games, maxIter=30, tol=1e-4
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (weight * value for weight, value in zip(weights, imputed, strict=True)),
        lit(model.intercept),
    )
    return _clip(1 / (1 + exp(-margin)), MIN_PROBABILITY, 1 - MIN_PROBABILITY)


def predict_winner(records: DataFrame, split_date: date) -> DataFrame:
    """Predict white's pre-game win probability for each test game, conditional on a decisive result."""
    games = current_games(
        records, "created_at", _white_won(col("winner")), *player_rating_columns()
    )
    games = materialize(
        drop_incomplete_rows(games, "created_at", "white_rating", "black_rating")
    )
    is_test = col("created_at") >= _day_start(split_date)
    probability = fit_win_probability(games.filter(~is_test), [_rating_lead()])
    return games.filter(is_test).select("id", "white_won", probability.alias("p_white"))


def games_at_cutoff(log: DataFrame) -> DataFrame:
    """Return each game's ratings, clocks and material as of its 40th logged move, along with the final result."""
    is_move = col("last_move").isNotNull()
    move_no = col("move_no")
    numbered = scan(
        drop_incomplete_rows(log, "game_id"),
        ["game_id"],
        FEED_ORDER,
        {"move_no": RunningTotal(is_move)},
    )
    is_cutoff_move = is_move & (move_no == CUTOFF_MOVES)
    within_cutoff = is_cutoff_move | (move_no < CUTOFF_MOVES)
    moves = sort_array(
        collect_list(when(within_cutoff, value_with_sort_key("last_move", ["move_no"])))
    )["value"]
    return (
        numbered.groupBy("game_id")
        .agg(
            F.max(when(is_cutoff_move, col("timestamp"))).alias("cut_ts"),
            _white_won(last_non_null("winner")),
            *[
                F.max(
                    when(
                        within_cutoff & (col("color") == color),
                        value_with_sort_key("rating"),
                    )
                )["value"].alias(f"{color}_rating")
                for color in COLORS
            ],
            F.max(when(within_cutoff, clock_reading(FEED_ORDER))).alias("clocks"),
            material_lead(moves).alias("material_lead"),
        )
        .filter(col("cut_ts").isNotNull())
    )


def live_win_probability(log: DataFrame, split_date: date) -> DataFrame:
    """Predict white's win probability at the 40th move of each test game, conditional on a decisive result."""
    games = materialize(games_at_cutoff(log))
    white_time, black_time = (
        greatest(col("clocks")[clock], lit(0.0)) for clock in ("wc", "bc")
    )
    time_lead = tanh(log1p(white_time) - log1p(black_time))
    is_test = col("cut_ts") >= _day_start(split_date)
    probability = fit_win_probability(
        games.filter(~is_test), [_rating_lead(), time_lead, col("material_lead")]
    )
    return games.filter(is_test).select(
        "game_id", "white_won", probability.alias("p_white")
    )


def predict_game_duration(records: DataFrame, split_date: date) -> DataFrame:
    """Predict each test game's duration as the median of similar training games, which minimises absolute error.

    Uses the median for the same clock settings, falling back to the same speed and then to the global median.
    """
    elapsed = seconds_between(col("created_at"), col("last_move_at")).cast("double")
    group_keys = {"by_clock": to_json("clock"), "by_speed": col("speed")}
    games = materialize(
        current_games(
            records,
            (col("created_at") >= _day_start(split_date)).alias("is_later"),
            when((elapsed >= 0) & (col("status") != "started"), elapsed).alias(
                "actual_sec"
            ),
            *[expr.alias(name) for name, expr in group_keys.items()],
        )
    )
    train_df = drop_incomplete_rows(games.filter(~col("is_later")), "actual_sec")
    test_df = games.filter("is_later")
    median = percentile_approx("actual_sec", 0.5)
    forecast = test_df
    for key in group_keys:
        medians = (
            drop_incomplete_rows(train_df, key)
            .groupBy(key)
            .agg(when(count("*") >= MIN_GAMES_PER_GROUP, median).alias(f"median_{key}"))
        )
        forecast = salted_join(
            forecast,
            medians,
            [key],
            ["id"],
            how="left",
            heavy=find_heavy_groups(test_df, [key]),
        )
    global_median = lit(train_df.agg(median).first()[0] or 0.0)
    predicted = coalesce(*[f"median_{key}" for key in group_keys], global_median)
    return forecast.select("id", "actual_sec", predicted.alias("predicted_sec"))
