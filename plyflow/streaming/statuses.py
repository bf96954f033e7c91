"""Incrementally maintain counts of exported games per status as newer records change game statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from plyflow.functions.text import token_count
from plyflow.operators.exports import newest_per_game
from plyflow.scratch import materialize
from plyflow.sources.table_set import Table, TableSet
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink


def _merge_status_totals(totals: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("nb_games", "with_moves", "move_count")
    ]
    return totals.groupBy("status").agg(*sums).filter(col("nb_games") > 0)


def _compute_status_deltas(games: DataFrame, sign: int) -> DataFrame:
    return games.select(
        "status",
        lit(sign).alias("nb_games"),
        (sign * col("move_count").isNotNull().cast("int")).alias("with_moves"),
        (sign * col("move_count")).alias("move_count"),
    )


_GAME_STATUSES = Table(
    "game_statuses",
    "id string, record_id bigint, status string, move_count bigint",
    newest_per_game,
    bucket_by="id",
)
_STATUS_TOTALS = Table(
    "status_totals",
    "status string, nb_games bigint, with_moves bigint, move_count bigint",
    _merge_status_totals,
)
STATUS_COUNTS = Table(
    "status_counts", "status string, nb_games bigint, avg_move_count double"
)


def stream_status_counts(
    records: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Republish game counts by current status for each batch of exported records.

    Games in the batch are subtracted from their previous status totals and added to their new ones; other
    games are not recounted.
    """

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        exported = batch.filter(col("id").isNotNull()).withColumn(
            "move_count", token_count(col("moves"))
        )
        previous = materialize(tables.lookup(_GAME_STATUSES, exported.select("id")))
        added = tables.add(_GAME_STATUSES, exported)
        if added is None:
            return
        latest = newest_per_game(previous.unionByName(added))
        deltas = _compute_status_deltas(latest, 1).unionByName(
            _compute_status_deltas(previous, -1)
        )
        totals = tables.replace(
            _STATUS_TOTALS, tables.read(_STATUS_TOTALS).unionByName(deltas)
        )
        tables.replace(
            STATUS_COUNTS,
            totals.withColumn("avg_move_count", try_divide("move_count", "with_moves")),
        )

    return start_table_sink(records, root, apply_batch, interval)
