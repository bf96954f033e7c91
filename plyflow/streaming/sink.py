"""Exactly-once delivery of micro-batches into a table set."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plyflow.filesystem import Location
from plyflow.scratch import scratch_scope
from plyflow.sources.table_set import TableSet

DEFAULT_INTERVAL = "60 seconds"
# Pass as the interval to process all available data and then stop.
AVAILABLE_NOW = None


def start_table_sink(
    stream: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, TableSet], object],
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the tables under ``root`` in a single commit.

    The batch ID is committed with its changes, so a batch that Spark replays after a restart is detected
    and not applied twice. The checkpoint is stored under ``root`` because it must stay in sync with the
    tables.
    """
    spark = stream.sparkSession
    tables = TableSet(spark, root)
    checkpoint = Location(spark, f"{tables.root}/_checkpoint")
    if tables.last_batch is not None and not checkpoint.exists():
        raise ValueError(
            f"{root} holds streamed tables but no checkpoint; new batches would pass for old ones"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if tables.has_batch(batch_id):
            # Upstream stateful operators must still run, or their state would miss this batch.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), tables.update(batch_id):
            apply_batch(batch, tables)

    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
