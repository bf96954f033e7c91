"""Analyses of activity, outcomes, players and openings."""

from pyspark.sql import DataFrame, SparkSession

from plyflow.analytics import (
    activity,
    fair_play,
    openings,
    outcomes,
    players,
    repertoires,
)
from plyflow.scratch import create_scratch_folder
from plyflow.sources.files import write_table
from plyflow.sources.tables import read_log, read_messages, read_table


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, moves, games and players by day, by feed, by both and overall."""
    return activity.daily_rollup(read_log(spark, data_dir))


def concurrent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent games per hour, for collector capacity planning."""
    return activity.concurrent_games(read_table(spark, data_dir, "game_records"))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct games and players per day, plus weekly and cumulative distinct players."""
    return activity.approx_active_players(read_log(spark, data_dir))


def approx_clock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the moving player's remaining time, by rating band and colour."""
    return activity.approx_clock_quantiles(read_log(spark, data_dir))


def games_by_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wins, length and duration of real games by final status."""
    return outcomes.games_by_final_status(read_log(spark, data_dir))


def time_trouble_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss rates by a side's minimum remaining clock time."""
    return outcomes.time_trouble_outcomes(read_log(spark, data_dir))


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual results with rating-based expectations, by rating gap and speed."""
    return outcomes.rating_gap_outcomes(read_table(spark, data_dir, "game_records"))


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by score for each week and speed."""
    return players.weekly_leaderboard(read_table(spark, data_dir, "game_records"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record of every pair of opponents."""
    return players.head_to_head(read_table(spark, data_dir, "game_records"))


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's current streak and longest winning and losing streaks."""
    return players.player_streaks(read_table(spark, data_dir, "game_records"))


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and returning players per week for each weekly cohort of new players."""
    return players.player_retention(read_table(spark, data_dir, "game_records"))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the games, wins and opponents in each player's sessions."""
    return players.player_sessions(read_table(spark, data_dir, "game_records"))


def player_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each player's ratings with their validity intervals (SCD Type 2), and return the table."""
    return write_table(
        players.rating_history(read_log(spark, data_dir)),
        create_scratch_folder(spark),
        "rating_history",
    )


def move_think_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clock time spent on each move, with the player's recent pace."""
    return players.think_times(read_log(spark, data_dir))


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by how unusually fast or uniform their move times are."""
    return fair_play.score_clock_anomalies(read_log(spark, data_dir))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and outcomes for each opening line of up to ten half-moves."""
    return openings.opening_tree(read_table(spark, data_dir, "game_records"))


def position_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results and most common reply for each board position reached in multiple games."""
    return openings.position_explorer(read_messages(spark, data_dir))


def approx_frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent board positions across all moves, with approximate counts."""
    return openings.approx_frequent_positions(read_messages(spark, data_dir))


def similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player, find the five players with the most similar opening repertoires."""
    return repertoires.similar_repertoires(read_table(spark, data_dir, "game_records"))
