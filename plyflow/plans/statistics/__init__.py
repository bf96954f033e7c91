"""Statistics per player and per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from plyflow.jobs import statistics
from plyflow.operators import games, stats
from plyflow.operators.enrich import extract_rows
from plyflow.operators.rows import literal_table
from plyflow.scratch import materialize, create_scratch_folder
from plyflow.sources.dashboard import read_parquet_or_empty
from plyflow.sources.files import write_table
from plyflow.sources.tables import read_log, read_messages


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's game count, move count and mean clock values from the stored log."""
    return stats.player_stats(read_log(spark, data_dir))


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's move count, last status and last winner from the stored log."""
    return stats.game_stats(read_log(spark, data_dir))


def publish_stats_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log and both statistics tables as one version; return the published ``game_stats``."""
    tables = statistics.publish_stats_tables(
        read_log(spark, data_dir), create_scratch_folder(spark)
    )
    return tables.read(statistics.GAME_STATS)


def refresh_stats_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the statistics from the stored log and new messages; return the published ``player_stats``."""
    messages_df = read_messages(spark, data_dir)
    history_df = read_log(spark, data_dir)
    return statistics.refresh_stats_tables(
        messages_df, create_scratch_folder(spark), history_df
    ).read(statistics.PLAYER_STATS)


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log, then new messages in three batches; return the dashboard metrics after each refresh."""
    root = create_scratch_folder(spark)
    dashboard_dir = create_scratch_folder(spark)
    new_df = materialize(extract_rows(read_messages(spark, data_dir)))
    batch_index = sum(
        (col("timestamp").cast("date") >= cutoff).cast("int")
        for cutoff in ("2025-03-10", "2025-03-16")
    )
    metric_rows = []
    for refresh_no, df in enumerate(
        [
            read_log(spark, data_dir),
            *(new_df.filter(batch_index == n) for n in range(3)),
        ]
    ):
        statistics.publish_stats_tables(df, root, dashboard_dir)
        metric_rows.append((refresh_no, *_read_dashboard_metrics(spark, dashboard_dir)))
    metric_names = "raw_rows n_players n_games player_games player_moves game_moves n_decided".split()
    return literal_table(
        spark,
        metric_rows,
        ", ".join(["refresh_no: int", *(f"{name}: bigint" for name in metric_names)]),
    )


def _read_dashboard_metrics(spark: SparkSession, folder: str) -> list[int]:
    log_df = read_parquet_or_empty(spark, f"{folder}/raw_data", "seq bigint")
    players_df = read_parquet_or_empty(
        spark, f"{folder}/player_stats", "num_games bigint, total_moves bigint"
    )
    games_df = read_parquet_or_empty(
        spark, f"{folder}/game_stats", "total_moves bigint, winner string"
    )
    n_players, *player_metrics = players_df.agg(
        count("*"), F.sum("num_games"), F.sum("total_moves")
    ).first()
    n_games, *game_metrics = games_df.agg(
        count("*"), F.sum("total_moves"), count("winner")
    ).first()
    return [
        metric or 0
        for metric in (
            log_df.count(),
            n_players,
            n_games,
            *player_metrics,
            *game_metrics,
        )
    ]


def player_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's actual wins and losses."""
    return games.count_player_wins(read_log(spark, data_dir))


def game_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged game's first and last clock values and the duration between them."""
    return games.compute_game_durations(read_log(spark, data_dir))


def game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard fact table, with one wide row per game."""
    return write_table(
        games.build_game_facts(read_log(spark, data_dir)),
        create_scratch_folder(spark),
        "game_facts",
    )
