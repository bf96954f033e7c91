"""Statistics job: append to the move log and publish it together with player and game statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plyflow.operators import stats
from plyflow.operators.enrich import extract_rows
from plyflow.operators.messages import stamp_ingest_time
from plyflow.scratch import materialize, scratch_scope
from plyflow.session import run_concurrently
from plyflow.sources.dashboard import append_log_rows, is_stale, upsert_rows
from plyflow.sources.log import MOVE_LOG, RAW_DATA, to_log_rows
from plyflow.sources.table_set import Table, TableSet

PLAYER_STATS = Table(
    "player_stats",
    stats.PLAYER_TOTALS_SCHEMA,
    stats.merge_player_totals,
    stats.player_stats_of,
    "player",
)
GAME_STATS = Table(
    "game_stats",
    stats.GAME_TOTALS_SCHEMA,
    stats.merge_game_totals,
    stats.game_stats_of,
    "game_id",
)
_PLAYER_GAMES = Table("seats", "player string, game_id string", bucket_by="game_id")


def ingest_log_rows(
    tables: TableSet,
    log_rows: DataFrame,
    like: DataFrame | None = None,
    history: DataFrame | None = None,
    dashboard: str | None = None,
) -> None:
    """Append new rows to the log and update player and game statistics. Do nothing if there are no new rows.

    Call this inside ``tables.update()``. ``history`` seeds the log if it doesn't exist yet. Later runs are
    incremental: they only write totals for the affected games and players, and only read the stored player-game
    pairs for those games. If ``dashboard`` is set, all three tables are mirrored to that directory as plain Parquet.
    """
    new_rows = MOVE_LOG.unseen(tables, to_log_rows(log_rows), like)
    if history is not None and not tables.has(RAW_DATA):
        history = to_log_rows(history)
        new_rows = history.unionByName(MOVE_LOG.not_in(history, new_rows, like))
    appended = tables.add(RAW_DATA, new_rows)
    if appended is None:
        return
    partial_aggs = materialize(stats.preaggregate_log(appended))

    def publish_player_stats() -> None:
        existing_pairs = tables.lookup(_PLAYER_GAMES, partial_aggs.select("game_id"))
        deltas = materialize(
            stats.compute_player_deltas(
                stats.compute_player_game_totals(partial_aggs, condensed=True),
                existing_pairs,
            )
        )
        new_pairs = deltas.filter(col("num_games") > 0)
        run_concurrently(
            tables.spark,
            lambda: tables.add(PLAYER_STATS, deltas),
            lambda: tables.add(_PLAYER_GAMES, new_pairs),
        )

    def publish_game_stats() -> None:
        tables.add(GAME_STATS, stats.game_totals(partial_aggs, condensed=True))

    run_concurrently(
        tables.spark,
        publish_player_stats,
        publish_game_stats,
        lambda: tables.add(MOVE_LOG.marks, partial_aggs),
    )
    if dashboard:
        dashboard_rows = append_log_rows(tables, appended, dashboard)
        changed = dashboard_rows if is_stale(tables, dashboard) else partial_aggs
        run_concurrently(
            tables.spark,
            lambda: upsert_rows(
                tables, PLAYER_STATS, changed.select("player"), dashboard
            ),
            lambda: upsert_rows(
                tables, GAME_STATS, changed.select("game_id"), dashboard
            ),
        )


def publish_stats_tables(
    log_rows: DataFrame, root: str, dashboard: str | None = None
) -> TableSet:
    """Publish ``raw_data``, ``player_stats`` and ``game_stats`` under ``root`` from already extracted log rows."""
    tables = TableSet(log_rows.sparkSession, root)
    with scratch_scope(), tables.update():
        ingest_log_rows(tables, log_rows, dashboard=dashboard)
    return tables


def refresh_stats_tables(
    messages: DataFrame,
    root: str,
    history: DataFrame | None = None,
    dashboard: str | None = None,
) -> TableSet:
    """Ingest the messages into the log under ``root`` and update all three tables atomically.

    ``history`` seeds the log if it doesn't exist yet. Rows at existing feed positions are never overwritten,
    so rerunning the job with the same messages is idempotent.
    """
    tables = TableSet(messages.sparkSession, root)
    with scratch_scope(), tables.update():
        ingest_log_rows(
            tables,
            extract_rows(stamp_ingest_time(messages)),
            messages,
            history,
            dashboard,
        )
    return tables


def append_history(
    log_rows: DataFrame,
    root: str,
    history: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Append rows with new feed positions to a log that has no statistics tables.

    Return the full log, with the appended rows flagged by ``is_new``.
    """
    tables = TableSet(log_rows.sparkSession, root)
    if tables.has(GAME_STATS) or tables.has(PLAYER_STATS):
        raise ValueError(
            f"{root} holds statistics, which would go stale; use publish_stats_tables"
        )
    with scratch_scope(), tables.update():
        if history is not None and not tables.has(RAW_DATA):
            MOVE_LOG.append(tables, to_log_rows(history))
        existing = tables.read(RAW_DATA).withColumn("is_new", lit(False))
        appended = MOVE_LOG.append(
            tables, MOVE_LOG.unseen(tables, to_log_rows(log_rows), like)
        )
    return (
        existing
        if appended is None
        else existing.unionByName(appended.withColumn("is_new", lit(True)))
    )
