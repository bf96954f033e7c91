"""Player and game statistics over the move log.

Both are derived from mergeable partial aggregates (*totals*), so an incremental refresh stores the totals
of the new rows alongside the existing ones instead of rescanning the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide

from plyflow.functions.aggregates import value_with_sort_key
from plyflow.functions.clocks import CLOCKS
from plyflow.operators.rows import drop_incomplete_rows

_SUM_COLUMNS = ("total_moves", "wc_sum", "wc_count", "bc_sum", "bc_count")
PLAYER_TOTALS_SCHEMA = (
    "player string, num_games bigint, total_moves bigint, "
    "wc_sum double, wc_count bigint, bc_sum double, bc_count bigint"
)
_POSITIONED_VALUE_TYPE = "struct<feed_id:string,seq:bigint,value:string>"
GAME_TOTALS_SCHEMA = f"game_id string, total_moves bigint, status {_POSITIONED_VALUE_TYPE}, winner {_POSITIONED_VALUE_TYPE}"


def _move_indicator() -> Column:
    return col("last_move").isNotNull().cast("bigint").alias("total_moves")


def _row_metrics() -> list[Column]:
    """Return expressions for a log row's contribution to each of ``_SUM_COLUMNS``."""
    metrics = [_move_indicator()]
    for name in CLOCKS:
        clock = nanvl(col(name), lit(None))
        metrics += [
            clock.alias(f"{name}_sum"),
            clock.isNotNull().cast("bigint").alias(f"{name}_count"),
        ]
    return metrics


def preaggregate_log(log: DataFrame) -> DataFrame:
    """Pre-aggregate the log by feed, game, player and result, keeping each group's maximum ``seq``.

    This leaves a few rows per game, enough to derive player-game totals, game totals and each feed's last ``seq``.
    """
    keys = ("feed_id", "game_id", "player", "status", "winner")
    grouped = log.select(*keys, "seq", *_row_metrics()).groupBy(*keys)
    return grouped.agg(
        F.max("seq").alias("seq"), *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def compute_player_game_totals(log: DataFrame, condensed: bool = False) -> DataFrame:
    """Compute totals per player and game. Set ``condensed`` if the log is pre-aggregated."""
    metrics = _SUM_COLUMNS if condensed else _row_metrics()
    player_metrics = drop_incomplete_rows(log, "player").select(
        "player", "game_id", *metrics
    )
    return player_metrics.groupBy("player", "game_id").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def compute_player_deltas(
    player_games: DataFrame, counted_pairs: DataFrame | None = None
) -> DataFrame:
    """Compute each player-game's delta to the player's totals. Those in ``counted_pairs`` add 0 to ``num_games``."""
    is_new = col("game_id").isNotNull()
    if counted_pairs is not None:
        player_games = player_games.join(
            counted_pairs.withColumn("is_counted", lit(True)),
            ["player", "game_id"],
            "left",
        )
        is_new &= col("is_counted").isNull()
    return player_games.select(
        "player", "game_id", is_new.cast("bigint").alias("num_games"), *_SUM_COLUMNS
    )


def merge_player_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per player."""
    return totals.groupBy("player").agg(
        *[F.sum(name).alias(name) for name in ("num_games", *_SUM_COLUMNS)]
    )


def player_stats_of(merged_totals: DataFrame) -> DataFrame:
    """Return each player's game and move counts, and the mean of each clock over their moves as either colour.

    ``wins`` is always 0, because rows with a player never have a result. It is kept for the dashboards
    that expect the column; use ``plyflow.operators.games.count_player_wins`` for the actual count.
    """
    return merged_totals.select(
        "player",
        "num_games",
        "total_moves",
        *[
            try_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
            for name in CLOCKS
        ],
        lit(0).cast("bigint").alias("wins"),
    )


def player_stats(log: DataFrame) -> DataFrame:
    """Compute the ``player_stats`` table from a move log."""
    return player_stats_of(
        merge_player_totals(compute_player_deltas(compute_player_game_totals(log)))
    )


def game_totals(log: DataFrame, condensed: bool = False) -> DataFrame:
    """Return each row's contribution to its game's totals. Set ``condensed`` if the log is pre-aggregated."""
    return drop_incomplete_rows(log, "game_id").select(
        "game_id",
        "total_moves" if condensed else _move_indicator(),
        value_with_sort_key("status").alias("status"),
        value_with_sort_key("winner").alias("winner"),
    )


def merge_game_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per game."""
    return totals.groupBy("game_id").agg(
        F.sum("total_moves").alias("total_moves"),
        F.max("status").alias("status"),
        F.max("winner").alias("winner"),
    )


def game_stats_of(merged_totals: DataFrame) -> DataFrame:
    """Return each game's move count, duplicates included, and its last status and winner, selected independently."""
    return merged_totals.select(
        "game_id",
        "total_moves",
        col("status.value").alias("status"),
        col("winner.value").alias("winner"),
    )


def game_stats(log: DataFrame) -> DataFrame:
    """Compute the ``game_stats`` table from a move log."""
    return game_stats_of(merge_game_totals(game_totals(log)))
