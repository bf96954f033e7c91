"""Read and write the message topic, backed by Kafka or a folder of equivalent records.

The Kafka functions require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, try_validate_utf8, when

from plyflow.schemas import FEED_ORDER
from plyflow.sources.files import write_table


def to_records(messages_df: DataFrame) -> DataFrame:
    """Replace ``feed_id`` and ``payload`` with binary ``key`` and ``value`` columns."""
    encoded_columns = {
        "key": col("feed_id").cast("binary"),
        "value": col("payload").cast("binary"),
    }
    return messages_df.withColumns(encoded_columns).drop("feed_id", "payload")


def publish_to_folder(messages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write records to ``<output_dir>/topic`` in feed order. A large feed may span consecutive files."""
    stored_df = write_table(
        to_records(messages_df).orderBy("key", "seq"), output_dir, "topic"
    )
    decoded_columns = {
        "feed_id": col("key").cast("string"),
        "payload": col("value").cast("string"),
    }
    return stored_df.withColumns(decoded_columns).select(messages_df.columns)


def to_producer_records(messages_df: DataFrame) -> DataFrame:
    """Build records partitioned and sorted by feed, since Kafka preserves per-key order only within one producer."""
    sorted_df = messages_df.repartition("feed_id").sortWithinPartitions(*FEED_ORDER)
    return to_records(sorted_df).select("key", "value")


def publish_to_kafka(messages_df: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic, preserving order within each feed."""
    options = {
        "kafka.bootstrap.servers": servers,
        "kafka.enable.idempotence": "true",
        "topic": topic,
    }
    to_producer_records(messages_df).write.format("kafka").options(**options).save()


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the ``topic_records`` schema."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest offsets, optionally limiting each micro-batch to ``records_per_batch``."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def _decode_utf8(column_name: str) -> Column:
    return try_validate_utf8(col(column_name).cast("string"))


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode topic records into messages, using the partition as ``feed_id`` if the key is null or invalid UTF-8.

    ``problem`` gives the reason for a null payload: ``no_value`` or ``bad_utf8``.
    """
    payload = _decode_utf8("msg_value")
    return records_df.select(
        "partition_no",
        col("msg_offset").alias("seq"),
        coalesce(_decode_utf8("msg_key"), col("partition_no").cast("string")).alias(
            "feed_id"
        ),
        col("broker_ts").alias("ingest_ts"),
        payload.alias("payload"),
        when(col("msg_value").isNull(), "no_value")
        .when(payload.isNull(), "bad_utf8")
        .alias("problem"),
    )
