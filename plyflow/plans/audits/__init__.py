"""Data quality audits of the collector feeds, the move log and the workbook."""

from pyspark.sql import DataFrame, SparkSession

from plyflow.analytics import (
    attribution,
    channels,
    feed_health,
    log_audits,
    reconstruction,
)
from plyflow.operators.enrich import extract_rows
from plyflow.sources.tables import read_log, read_messages, read_table


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's message kinds, malformed payloads, orphan moves, resends and late messages."""
    return feed_health.quality_profile(read_messages(spark, data_dir))


def feed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the feeds by header, so any game can be located and replayed."""
    return feed_health.feed_segments(read_messages(spark, data_dir))


def color_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mismatches between the move colours derived from turn counts and from board positions."""
    return attribution.detect_color_mismatches(read_messages(spark, data_dir))


def reroute_late_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves attributed to the wrong game, with their correct game, colour and player."""
    return attribution.reattribute_late_moves(read_messages(spark, data_dir))


def repaired_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the move log: reattribute late moves, fix mismatched colours and players, and drop resends."""
    return attribution.repair_move_log(read_messages(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each game's received moves match its exported record."""
    return feed_health.feed_completeness(
        read_messages(spark, data_dir), read_table(spark, data_dir, "game_records")
    )


def reconstruct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each game's most complete move list from its fragments across all feeds."""
    return reconstruction.reconstruct_games(read_messages(spark, data_dir))


def best_fetch_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by keeping each game's longest fetch and dropping its resends."""
    return log_audits.longest_fetch_per_game(read_log(spark, data_dir))


def unfinished_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale games that have no result and should be fetched again."""
    return log_audits.unfinished_games(read_log(spark, data_dir))


def result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose published status and winner may be unreliable."""
    return log_audits.result_conflicts(read_log(spark, data_dir))


def sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually entered results against the workbook's log rows."""
    log_sheet = read_table(spark, data_dir, "sheet_rows")
    results_sheet = read_table(spark, data_dir, "sheet_results")
    return log_audits.reconcile_sheets(log_sheet, results_sheet)


def duration_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the clock-based duration estimate per time control."""
    log = extract_rows(read_messages(spark, data_dir))
    return log_audits.duration_estimate_error(
        log, read_table(spark, data_dir, "game_records")
    )


def featured_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's games that were published, only captured, or missed."""
    return channels.featured_coverage(
        read_table(spark, data_dir, "channel_snapshots"),
        read_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "game_captures"),
    )


def featured_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each game was featured on a channel, per collector."""
    return channels.featured_game_intervals(
        read_table(spark, data_dir, "channel_snapshots")
    )
