"""Join the poll stream with the message stream to measure featured-game latency.

Either side may arrive out of order and arbitrarily late. A stream-stream join would therefore keep every
row in state and never emit unmatched polls, so both sides are stored as tables instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, floor, struct, when
from pyspark.sql.streaming import StreamingQuery

from plyflow.functions.dates import epoch_seconds, seconds_between
from plyflow.operators.captures import pick_featured_game
from plyflow.operators.messages import decode_headers
from plyflow.operators.sequences import forward_asof_join
from plyflow.scratch import materialize
from plyflow.session import run_concurrently
from plyflow.sources.table_set import Table, TableSet
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink

MAX_LATENCY_SECONDS = 60 * 60


def _get_earliest_arrivals(matches: DataFrame) -> DataFrame:
    arrival = when(
        F.col("header_seq").isNotNull(),
        struct("arrived_ts", "header_seq", "latency_ms"),
    )
    return (
        matches.groupBy("snapshot_id", "feed_id", "game_id")
        .agg(F.min(arrival).alias("arrival"))
        .select("snapshot_id", "feed_id", "game_id", "arrival.*")
    )


_GAME_PERIOD_FIELDS = "feed_id string, game_id string, period bigint"
_PICKS = Table(
    "picks",
    f"{_GAME_PERIOD_FIELDS}, snapshot_id bigint, polled_ts timestamp_ntz",
    bucket_by="period",
)
_ARRIVALS = Table(
    "arrivals",
    f"{_GAME_PERIOD_FIELDS}, seq bigint, ingest_ts timestamp_ntz",
    bucket_by="period",
)
FEATURED_LATENCY = Table(
    "featured_latency",
    "snapshot_id bigint, feed_id string, game_id string, "
    "arrived_ts timestamp_ntz, header_seq bigint, latency_ms bigint",
    _get_earliest_arrivals,
)


def _append_and_load_candidates(
    tables: TableSet, table: Table, new_rows: DataFrame, partners: DataFrame, reach: int
) -> DataFrame:
    """Append ``new_rows`` to the table and return them with the existing rows that may match ``partners``.

    ``partners`` holds the new rows on the other side of the join. A period spans the maximum latency, so
    candidates fall in the same period or the adjacent one at offset ``reach``.
    """
    periods = explode(array("period", F.col("period") + reach)).alias("period")
    existing = tables.lookup(table, partners.select("feed_id", "game_id", periods))
    added = tables.add(table, new_rows)
    return existing if added is None else existing.unionByName(added)


def stream_featured_latency(
    snapshots: DataFrame,
    messages: DataFrame,
    root: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Match each poll's featured game to its first header in the same feed within the next hour.

    An unmatched poll is written immediately with a null arrival, and updated when a first or earlier
    matching header arrives. Only the games and hours affected by a batch are read and joined again.
    """
    join_keys = ["feed_id", "game_id"]
    picks = pick_featured_game(snapshots).drop("channel")
    headers = decode_headers(messages).select(
        "feed_id", F.col("id").alias("game_id"), "seq", "ingest_ts"
    )
    events = picks.unionByName(
        headers.filter(F.col("game_id") != ""), allowMissingColumns=True
    )
    event_seconds = epoch_seconds(coalesce("polled_ts", "ingest_ts"))

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        batch = materialize(
            batch.withColumn(
                "period", floor(event_seconds / MAX_LATENCY_SECONDS).cast("bigint")
            )
        )
        new_picks = batch.filter("snapshot_id IS NOT NULL")
        new_arrivals = batch.filter("snapshot_id IS NULL")
        candidate_picks, candidate_arrivals = run_concurrently(
            batch.sparkSession,
            lambda: _append_and_load_candidates(
                tables, _PICKS, new_picks, partners=new_arrivals, reach=-1
            ),
            lambda: _append_and_load_candidates(
                tables, _ARRIVALS, new_arrivals, partners=new_picks, reach=1
            ),
        )
        matched = forward_asof_join(
            candidate_picks,
            candidate_arrivals,
            join_keys,
            "polled_ts",
            ["ingest_ts", "seq"],
        )
        latency_seconds = seconds_between(F.col("polled_ts"), F.col("answer.ingest_ts"))
        arrival_cols = {
            "arrived_ts": F.col("answer.ingest_ts"),
            "header_seq": F.col("answer.seq"),
            "latency_ms": floor(latency_seconds * 1000),
        }
        on_time_cols = {
            name: when(latency_seconds <= MAX_LATENCY_SECONDS, col)
            for name, col in arrival_cols.items()
        }
        tables.add(FEATURED_LATENCY, matched.withColumns(on_time_cols))

    return start_table_sink(events, root, apply_batch, interval)
