"""Streaming queries that track each feed's current game: the move log, statistics and scoreboard.

Each feed must arrive in ``seq`` order across batches; order within a batch doesn't matter. A feed's
game, players and turn are stored as one row in a cursor table, committed with the batch's output.
Unlike a per-key state function, this lets a high-volume feed be distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from plyflow.functions.aggregates import last_non_null
from plyflow.jobs.statistics import ingest_log_rows
from plyflow.operators.enrich import (
    FEED_CURSORS_SCHEMA,
    attach_game_context,
    compute_feed_cursors,
    project_log_rows,
)
from plyflow.operators.messages import stamp_ingest_time
from plyflow.scratch import materialize
from plyflow.sources.log import MOVE_LOG
from plyflow.sources.table_set import Table, TableSet
from plyflow.sources.tables import repartition_messages
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink

CURSORS = Table(
    "feed_cursors",
    f"{FEED_CURSORS_SCHEMA}, first_seq bigint",
    lambda cursors: compute_feed_cursors(cursors, first="first_seq"),
    bucket_by="feed_id",
)


def _advance_feed_cursors(
    batch: DataFrame, tables: TableSet, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Advance the cursors past the batch and return its log rows and each feed's first and last ``seq``."""
    messages = repartition_messages(stamp_ingest_time(batch))
    cursors = (
        tables.lookup(CURSORS, batch.select("feed_id")).drop("first_seq")
        if tables.has(CURSORS)
        else None
    )
    log_rows = materialize(
        project_log_rows(
            attach_game_context(messages, cursors, extra_cols),
            "header",
            "turn",
            *extra_cols,
        )
    )
    new_cursors = tables.add(CURSORS, compute_feed_cursors(log_rows))
    seq_bounds = (
        log_rows
        if new_cursors is None
        else new_cursors.select(
            "feed_id", explode(array("first_seq", "seq")).alias("seq")
        )
    )
    return log_rows, seq_bounds


def stream_enrich_moves(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append exactly one log row per header and move to ``raw_data``."""

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        log_rows, seq_bounds = _advance_feed_cursors(batch, tables)
        MOVE_LOG.append(tables, MOVE_LOG.unseen(tables, log_rows, like=seq_bounds))

    return start_table_sink(messages, root, apply_batch, interval)


def stream_refresh_stats(
    messages: DataFrame,
    root: str,
    interval: str | None = DEFAULT_INTERVAL,
    history: DataFrame | None = None,
    dashboard: str | None = None,
) -> StreamingQuery:
    """Append to ``raw_data`` and republish it with both statistics tables whenever a batch has new rows.

    ``history`` seeds the log if it doesn't exist yet. If ``dashboard`` is set, the tables are also exported
    to that directory as plain Parquet.
    """

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        log_rows, seq_bounds = _advance_feed_cursors(batch, tables)
        ingest_log_rows(
            tables, log_rows, like=seq_bounds, history=history, dashboard=dashboard
        )

    return start_table_sink(messages, root, apply_batch, interval)


def _merge_scores(scores: DataFrame) -> DataFrame:
    board = struct("fen", "last_move", "wc", "bc")
    return (
        scores.groupBy("feed_id", "game_id")
        .agg(
            last_non_null("status", ["last_seq"]).alias("status"),
            last_non_null("winner", ["last_seq"]).alias("winner"),
            F.sum("n_moves").alias("n_moves"),
            max_by(board, when(col("n_moves") > 0, col("last_seq"))).alias("board"),
            F.max("last_seq").alias("last_seq"),
        )
        .select(
            "feed_id", "game_id", "status", "winner", "n_moves", "board.*", "last_seq"
        )
    )


SCOREBOARD = Table(
    "scoreboard",
    "feed_id string, game_id string, status string, winner string, n_moves bigint, "
    "fen string, last_move string, wc double, bc double, last_seq bigint",
    _merge_scores,
)


def stream_live_scoreboard(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert the latest board, clocks and result of every game in each batch into ``scoreboard``."""

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        log_rows, _ = _advance_feed_cursors(batch, tables, "fen")
        log_rows = log_rows.filter(col("game_id").isNotNull())
        tables.add(
            SCOREBOARD,
            log_rows.withColumns(
                {"n_moves": col("color").isNotNull(), "last_seq": col("seq")}
            ),
        )

    return start_table_sink(messages, root, apply_batch, interval)
