"""Ingest channel listings and captures as messages, and transform the messages into the move log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plyflow.jobs import collect, extract, statistics
from plyflow.operators import captures, enrich, messages
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import create_scratch_folder
from plyflow.sources import log, topic
from plyflow.sources.tables import read_log, read_messages, read_table


def scan_ndjson_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the captured game feeds into ordered messages, one per non-blank line."""
    return captures.scan_captures(read_table(spark, data_dir, "game_captures"))


def pick_featured_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the game to collect from each poll of the channel listing."""
    return captures.pick_featured_game(
        read_table(spark, data_dir, "channel_snapshots")
    ).drop("polled_ts")


def publish_featured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector job, and return the messages that it published."""
    snapshots = read_table(spark, data_dir, "channel_snapshots")
    game_captures = read_table(spark, data_dir, "game_captures")
    return collect.publish_featured_feeds(
        snapshots, game_captures, create_scratch_folder(spark)
    )


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored messages into a topic folder as keyed UTF-8 records, and decode them again."""
    return topic.publish_to_folder(
        read_table(spark, data_dir, "feed_messages"), create_scratch_folder(spark)
    )


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message its producer's timestamp, falling back to the processing time."""
    return messages.stamp_ingest_time(
        read_table(spark, data_dir, "feed_messages")
    ).drop("payload")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its kind and typed fields."""
    return messages.decode_messages(read_messages(spark, data_dir)).drop(
        "ingest_ts", "payload"
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed position and kind of each header and move message."""
    return messages.classify_messages(read_messages(spark, data_dir)).select(
        *FEED_ORDER, "kind"
    )


def attach_game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each header and move with the ``seq``, game ID and players of its feed's latest header."""
    return enrich.attach_game_context(read_messages(spark, data_dir)).select(
        *FEED_ORDER,
        col("header.seq").alias("header_seq"),
        col("header.id").alias("game_id"),
        "header.white_player",
        "header.black_player",
    )


def _colored_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    with_context = enrich.attach_game_context(read_messages(spark, data_dir))
    return enrich.assign_move_color(with_context).filter(messages.is_kind("move"))


def alternate_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each move's turn number since the latest header, and the colour derived from it."""
    return _colored_moves(spark, data_dir).select(*FEED_ORDER, "turn", "color")


def attribute_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and rating of the player who made each move."""
    return enrich.attribute_player(_colored_moves(spark, data_dir)).select(
        *FEED_ORDER, "player", "rating"
    )


def project_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project header messages to log rows. This needs neither the moves nor a shuffle."""
    return enrich.header_rows(read_table(spark, data_dir, "feed_messages"))


def project_move_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project move messages to log rows."""
    return enrich.extract_rows(read_messages(spark, data_dir)).filter(
        col("color").isNotNull()
    )


def extract_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job, and return the move log that it wrote."""
    return extract.extract_raw_data(
        read_messages(spark, data_dir), create_scratch_folder(spark)
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored move log with the ``raw_data`` schema, or an empty DataFrame if none exists yet."""
    return log.load_history(spark, f"{data_dir}/move_history.parquet")


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the messages' rows into the stored log, and return it with the new feed positions flagged."""
    feed_messages = read_messages(spark, data_dir)
    history = read_log(spark, data_dir)
    return statistics.append_history(
        enrich.extract_rows(feed_messages),
        create_scratch_folder(spark),
        history,
        like=feed_messages,
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each log row's game, player and move fields as a JSON object, keeping null fields."""
    fields = ("game_id", "player", "rating", "last_move", "color", "status", "winner")
    return messages.encode_records(read_log(spark, data_dir), fields).select(
        *FEED_ORDER, "payload"
    )
