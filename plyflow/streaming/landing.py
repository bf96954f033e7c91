"""Streaming queries that store raw messages in the topic's landing table and the per-game archive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plyflow.jobs.archive import MESSAGE_ARCHIVE, cluster_by_game, write_game_files
from plyflow.operators.archive import key_records_by_game
from plyflow.operators.skew import filter_by_keys
from plyflow.scratch import materialize
from plyflow.sources.log import PositionLog
from plyflow.sources.table_set import Table, TableSet
from plyflow.sources.tables import repartition_messages
from plyflow.sources.topic import decode_records
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink

LANDED_MESSAGES = Table(
    "messages",
    "partition_no bigint, seq bigint, feed_id string, ingest_ts timestamp_ntz, payload string, problem string",
)
_LANDING_LOG = PositionLog(LANDED_MESSAGES, "partition_no", "bigint")
_TOPIC_ARCHIVE = Table(
    "topic_archive",
    "game_id string, position struct<partition_no:bigint,seq:bigint>, payload string",
    bucket_by="game_id",
)


def land_topic(
    records: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each topic record to ``messages`` exactly once, no matter how late it is redelivered.

    Deduplication uses each partition's highest stored offset, so no per-record state is needed.
    """

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        messages = decode_records(batch)
        new_messages = _LANDING_LOG.unseen(tables, messages.distinct(), like=messages)
        _LANDING_LOG.append(
            tables, new_messages.sortWithinPartitions("partition_no", "seq")
        )

    return start_table_sink(records, root, apply_batch, interval)


def stream_archive_games(
    messages: DataFrame,
    root: str,
    interval: str | None = DEFAULT_INTERVAL,
    game_files: bool = False,
) -> StreamingQuery:
    """Append messages that have a game ID to ``message_archive``, leaving existing records unchanged.

    A game's JSON array is built on read, so it is always up to date. If ``game_files`` is set, each batch
    also rewrites one file per affected game, reading only those games' buckets.
    """

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        added = tables.add(
            MESSAGE_ARCHIVE,
            cluster_by_game(key_records_by_game(repartition_messages(batch))),
        )
        if game_files and added is not None:
            write_game_files(
                materialize(tables.lookup(MESSAGE_ARCHIVE, added.select("game_id"))),
                tables.root,
            )

    return start_table_sink(messages, root, apply_batch, interval)


def stream_game_files(
    records: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain one JSON array per game in ``<root>/game_files`` directly from topic records.

    Records may arrive out of order or be redelivered at any time. Each batch rewrites only games with new records.
    """

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        incoming = materialize(
            key_records_by_game(
                decode_records(batch), ["partition_no", "seq"]
            ).distinct()
        )
        existing = materialize(
            tables.lookup(_TOPIC_ARCHIVE, incoming.select("game_id"))
        )
        added = tables.add(
            _TOPIC_ARCHIVE,
            incoming.join(existing, ["game_id", "position"], "left_anti"),
        )
        if added is not None:
            write_game_files(
                filter_by_keys(existing, added.select("game_id")).unionByName(added),
                tables.root,
            )

    return start_table_sink(records, root, apply_batch, interval)
