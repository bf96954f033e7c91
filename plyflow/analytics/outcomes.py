"""Game outcome statistics by final status, time trouble and rating gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from plyflow.functions.aggregates import last_non_null
from plyflow.functions.chess import COLORS, band_from, expected_score
from plyflow.functions.clocks import CLOCKS, game_duration
from plyflow.functions.text import finite_or_null
from plyflow.operators.exports import (
    current_games,
    outcome,
    outcome_counts,
    points,
    player_rating_columns,
)
from plyflow.operators.games import group_by_game
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.sequences import exact_median
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize_and_measure

TIME_TROUBLE_SECONDS = (5, 15, 60)


def games_by_final_status(move_log: DataFrame) -> DataFrame:
    """Count games (not log rows) by final status, with win counts, mean move count and exact median duration."""
    games, totals = materialize_and_measure(
        group_by_game(move_log)
        .agg(
            last_non_null("status").alias("status"),
            last_non_null("winner").alias("winner"),
            count("last_move").alias("n_moves"),
            game_duration(FEED_ORDER).alias("duration_sec"),
        )
        .drop("game_id"),
        games=count("*"),
    )
    counts = games.groupBy("status").agg(
        count("*").alias("nb_games"),
        (count("*") / max(totals["games"], 1)).alias("share"),
        *[count_if(col("winner") == color).alias(f"{color}_wins") for color in COLORS],
        avg("n_moves").alias("avg_move_count"),
    )
    medians = exact_median(games, ["status"], "duration_sec").toDF(
        "_status", "median_duration_sec"
    )
    return counts.join(medians, col("status").eqNullSafe(col("_status")), "left").drop(
        "_status"
    )


def time_trouble_outcomes(move_log: DataFrame) -> DataFrame:
    """Compute losses, losses on time and the loss rate in decisive games, by colour and minimum-clock band."""
    min_clocks = [
        struct(
            lit(color).alias("color"), F.min(finite_or_null(col(clock))).alias("lowest")
        )
        for color, clock in zip(COLORS, CLOCKS, strict=True)
    ]
    bands = [
        when(col("lowest") < seconds, f"under_{seconds}")
        for seconds in TIME_TROUBLE_SECONDS
    ]
    is_loss = col("color") != col("winner")
    return (
        group_by_game(move_log)
        .agg(
            last_non_null("status").alias("status"),
            last_non_null("winner").alias("winner"),
            array(*min_clocks).alias("sides"),
        )
        .filter(col("winner").isin(*COLORS))
        .select("status", "winner", inline("sides"))
        .filter(col("lowest").isNotNull())
        .groupBy("color", coalesce(*bands, lit("comfortable")).alias("band"))
        .agg(
            count("*").alias("n_sides"),
            count_if(is_loss).alias("n_lost"),
            count_if(is_loss & (col("status") == "outoftime")).alias("n_lost_on_time"),
        )
        .withColumn("loss_rate", col("n_lost") / col("n_sides"))
    )


def rating_gap_outcomes(records: DataFrame) -> DataFrame:
    """Compute White's actual and expected score, by speed and 100-point band of White's rating advantage."""
    games = current_games(records, "speed", outcome(), *player_rating_columns())
    rating_gap = col("white_rating").cast("bigint") - col("black_rating")
    return (
        drop_incomplete_rows(games, "outcome", "white_rating", "black_rating")
        .groupBy("speed", band_from(rating_gap, 100).alias("gap_from"))
        .agg(
            count("*").alias("n_games"),
            *outcome_counts(),
            avg(points(lit("white"))).alias("white_score"),
            avg(expected_score(rating_gap)).alias("expected_score"),
        )
    )
