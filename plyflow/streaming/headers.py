"""Streaming queries over header messages: result announcements and player profiles.

Both partially aggregate each batch before the shuffle and access state only for the games or players in it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from plyflow.functions.aggregates import last_non_null
from plyflow.functions.chess import COLORS, by_color
from plyflow.operators.messages import decode_headers
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize
from plyflow.sources.table_set import Table, TableSet
from plyflow.streaming.sink import DEFAULT_INTERVAL, start_table_sink

ANNOUNCEMENTS = Table(
    "announcements",
    "feed_id string, game_id string, seq bigint, ingest_ts timestamp_ntz, "
    "status string, winner string, winner_name string",
    bucket_by="game_id",
)


def stream_game_results(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append the first result per feed and game to ``announcements``, ignoring later results."""
    winner_name = by_color(
        col("winner"), col("white_player"), col("black_player")
    ).alias("winner_name")
    game_keys = ["feed_id", "game_id"]

    def apply_batch(batch: DataFrame, tables: TableSet) -> None:
        first_results = materialize(
            decode_headers(batch)
            .filter((col("id") != "") & (col("status") != "started"))
            .groupBy("feed_id", col("id").alias("game_id"))
            .agg(
                F.min(
                    struct("seq", "ingest_ts", "status", "winner", winner_name)
                ).alias("result")
            )
            .select(*game_keys, "result.*")
        )
        announced = tables.lookup(ANNOUNCEMENTS, first_results.select(game_keys))
        tables.add(ANNOUNCEMENTS, first_results.join(announced, game_keys, "left_anti"))

    return start_table_sink(messages, root, apply_batch, interval)


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest_profile = max_by(struct(*profiles.columns), "n_sightings")
    return (
        profiles.groupBy("player")
        .agg(latest_profile.alias("profile"))
        .select("profile.*")
    )


PLAYER_PROFILES = Table(
    "player_profiles",
    "player string, n_sightings bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "peak_rating int, latest_rating int",
    _get_latest_profiles,
)


def build_player_profiles(messages: DataFrame) -> DataFrame:
    """Aggregate each player's header count, first and last seen times, and peak and latest ratings.

    Accepts a batch or streaming DataFrame.
    """
    player_structs = [
        struct(
            col(f"{color}_player").alias("player"),
            col(f"{color}_rating").alias("rating"),
        )
        for color in COLORS
    ]
    return (
        decode_headers(messages)
        .select("ingest_ts", *FEED_ORDER, inline(array(*player_structs)))
        .filter(col("player").isNotNull())
        .groupBy("player")
        .agg(
            count("*").alias("n_sightings"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.max("rating").alias("peak_rating"),
            last_non_null("rating", ["ingest_ts", *FEED_ORDER]).alias("latest_rating"),
        )
    )


def stream_player_profiles(
    messages: DataFrame, root: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert the players in each batch into ``player_profiles``. Messages may arrive out of order."""
    return start_table_sink(
        build_player_profiles(messages),
        root,
        lambda batch, tables: tables.add(PLAYER_PROFILES, batch),
        interval,
    )
