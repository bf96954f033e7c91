"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plyflow.jobs.archive import MESSAGE_ARCHIVE, read_game_files, write_game_arrays
from plyflow.jobs.statistics import GAME_STATS, publish_stats_tables
from plyflow.operators.archive import collect_records
from plyflow.scratch import create_scratch_folder
from plyflow.sources.log import RAW_DATA
from plyflow.sources.table_set import TableSet
from plyflow.sources.tables import read_log, stream_table
from plyflow.streaming import headers, landing, latency, moves, statuses, traffic
from plyflow.streaming.sink import AVAILABLE_NOW


def _run_available_now(
    job: Callable[..., StreamingQuery], *streams: DataFrame, **options
) -> TableSet:
    spark = streams[0].sparkSession
    root = create_scratch_folder(spark)
    job(*streams, root, AVAILABLE_NOW, **options).awaitTermination()
    return TableSet(spark, root)


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "feed_messages")


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each broker record exactly once as a text message, and return the messages."""
    records = stream_table(spark, data_dir, "topic_records")
    return _run_available_now(landing.land_topic, records).read(landing.LANDED_MESSAGES)


def stream_enrich_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move log written by the streaming enrichment job."""
    return _run_available_now(
        moves.stream_enrich_moves, _stream_messages(spark, data_dir)
    ).read(RAW_DATA)


def stream_refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming refresh on top of the stored log, and return the latest ``game_stats``."""
    history = read_log(spark, data_dir)
    tables = _run_available_now(
        moves.stream_refresh_stats, _stream_messages(spark, data_dir), history=history
    )
    if not tables.has(RAW_DATA):
        # An empty stream triggers no micro-batch, so the stored log is the full history.
        tables = publish_stats_tables(history, tables.root)
    return tables.read(GAME_STATS)


def stream_archive_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream, export the archive as JSON arrays, and return each game's records."""
    tables = _run_available_now(
        landing.stream_archive_games, _stream_messages(spark, data_dir)
    )
    archive = tables.read(MESSAGE_ARCHIVE)
    write_game_arrays(archive, tables.root)
    return collect_records(archive)


def stream_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records into per-game JSON arrays, and return all their elements."""
    tables = _run_available_now(
        landing.stream_game_files, stream_table(spark, data_dir, "topic_records")
    )
    return read_game_files(spark, tables.root)


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest board, clocks and result for each game and feed."""
    return _run_available_now(
        moves.stream_live_scoreboard, _stream_messages(spark, data_dir)
    ).read(moves.SCOREBOARD)


def stream_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result announcements, deduplicated by game and feed."""
    return _run_available_now(
        headers.stream_game_results, _stream_messages(spark, data_dir)
    ).read(headers.ANNOUNCEMENTS)


def stream_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's appearances, with their peak and latest rating."""
    return _run_available_now(
        headers.stream_player_profiles, _stream_messages(spark, data_dir)
    ).read(headers.PLAYER_PROFILES)


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported games by current status."""
    records = stream_table(spark, data_dir, "game_records")
    return _run_available_now(statuses.stream_status_counts, records).read(
        statuses.STATUS_COUNTS
    )


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's throughput over ten-minute sliding windows."""
    return _run_available_now(
        traffic.stream_feed_throughput, _stream_messages(spark, data_dir)
    ).read(traffic.FEED_THROUGHPUT)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's uptime sessions."""
    return _run_available_now(
        traffic.stream_feed_sessions, _stream_messages(spark, data_dir)
    ).read(traffic.FEED_SESSIONS)


def stream_featured_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each featured game's latency from selection to arrival, if it arrived."""
    snapshots = stream_table(spark, data_dir, "channel_snapshots")
    tables = _run_available_now(
        latency.stream_featured_latency, snapshots, _stream_messages(spark, data_dir)
    )
    return tables.read(latency.FEATURED_LATENCY).drop("arrived_ts")
