"""Player pools, rankings, forecasts and player clustering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plyflow.models import forecasts, player_types, pools, rankings
from plyflow.sources.tables import read_log, read_table

# Default train/test split dates: models train on earlier games and predict games from this date on.
EXPORT_SPLIT_DATE = date(2025, 3, 3)
LOG_SPLIT_DATE = date(2025, 2, 17)


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the opponent graph's connected components; ratings are only comparable within a component."""
    return pools.find_opponent_components(read_table(spark, data_dir, "game_records"))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of players who mostly play each other."""
    return pools.detect_player_communities(read_table(spark, data_dir, "game_records"))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank over the win graph."""
    return rankings.compute_player_pagerank(read_table(spark, data_dir, "game_records"))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a strength score per player, adjusted for opponent strength."""
    return rankings.fit_player_strength(read_table(spark, data_dir, "game_records"))


def win_chain_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shortest-path distance in the win graph to the player with the most wins."""
    return rankings.compute_win_chain_distance(
        read_table(spark, data_dir, "game_records")
    )


def weekly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute weekly Elo ratings from game results alone."""
    return rankings.compute_weekly_elo_ratings(
        read_table(spark, data_dir, "game_records")
    )


def predict_winner(
    spark: SparkSession, data_dir: str, split_date: date = EXPORT_SPLIT_DATE
) -> DataFrame:
    """Predict White's pre-game win probability for each game on or after ``split_date``."""
    return forecasts.predict_winner(
        read_table(spark, data_dir, "game_records"), split_date
    )


def predict_game_duration(
    spark: SparkSession, data_dir: str, split_date: date = EXPORT_SPLIT_DATE
) -> DataFrame:
    """Predict how long each game on or after ``split_date`` will occupy a collector."""
    return forecasts.predict_game_duration(
        read_table(spark, data_dir, "game_records"), split_date
    )


def live_win_probability(
    spark: SparkSession, data_dir: str, split_date: date = LOG_SPLIT_DATE
) -> DataFrame:
    """Predict White's win probability as of the 40th move for each logged game on or after ``split_date``."""
    return forecasts.live_win_probability(read_log(spark, data_dir), split_date)


def player_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into four clusters by game length, clock time and rating."""
    return player_types.cluster_players(read_log(spark, data_dir))
