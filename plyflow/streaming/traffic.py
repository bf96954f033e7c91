"""Streaming queries that monitor each feed's throughput and uptime.

Messages may arrive out of order, and late data is never dropped. Without a watermark, Spark could never
evict window and session state, so each batch is aggregated independently and merged into the stored
table instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from plyflow.operators.messages import decode_messages, is_kind
from plyflow.operators.sequences import SESSION_GAP_SECONDS, assign_sessions
from plyflow.sources.table_set import Table, TableSet
from plyflow.sources.tables import repartition_messages
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink


def _merge_traffic(traffic: DataFrame) -> DataFrame:
    keys = ("feed_id", "window_start")
    return traffic.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in traffic.columns if name not in keys]
    )


FEED_THROUGHPUT = Table(
    "feed_throughput",
    "feed_id string, window_start timestamp_ntz, n_messages bigint, n_malformed bigint, "
    "n_headers bigint, n_moves bigint, payload_bytes bigint",
    _merge_traffic,
)


def stream_feed_throughput(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Aggregate each feed's traffic in 10-minute windows sliding by 5 minutes; late messages update their windows."""

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        traffic = decode_messages(repartition_messages(batch)).select(
            "feed_id",
            "ingest_ts",
            lit(1).alias("n_messages"),
            is_kind("malformed").alias("n_malformed"),
            is_kind("header").alias("n_headers"),
            is_kind("move").alias("n_moves"),
            coalesce(octet_length("payload"), lit(0)).alias("payload_bytes"),
        )
        window = F.window("ingest_ts", "10 minutes", "5 minutes")
        tables.add(FEED_THROUGHPUT, traffic.withColumn("window_start", window["start"]))

    return start_table_sink(messages, root, apply_batch, interval)


def _merge_intervals(stretches: DataFrame, group_key: Column) -> DataFrame:
    merged = stretches.groupBy("feed_id", group_key.alias("_together")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_messages").alias("n_messages"),
    )
    return merged.drop("_together")


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    # Intervals that start in the same gap-sized window share a session, so they can be merged before sorting.
    pre_aggregated = _merge_intervals(
        stretches, F.window("session_start", f"{SESSION_GAP_SECONDS} seconds")
    )
    sessionized = assign_sessions(
        pre_aggregated,
        ["feed_id"],
        ["session_start"],
        "session_end",
        SESSION_GAP_SECONDS,
    )
    return _merge_intervals(sessionized, col("session"))


FEED_SESSIONS = Table(
    "feed_sessions",
    "feed_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_messages bigint",
    _merge_sessions,
)


def stream_feed_sessions(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Sessionize each feed on inactivity gaps of over 30 minutes; a late message can merge two sessions."""

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        ingest_ts = col("ingest_ts")
        intervals = batch.withColumns(
            {"session_start": ingest_ts, "session_end": ingest_ts, "n_messages": lit(1)}
        )
        tables.add(FEED_SESSIONS, intervals)

    return start_table_sink(messages, root, apply_batch, interval)
