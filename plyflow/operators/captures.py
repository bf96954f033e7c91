"""Convert channel listings and captured game feeds into the messages that collectors publish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    element_at,
    from_json,
    get_json_object,
    inline_outer,
    map_entries,
    map_values,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from plyflow.functions import json
from plyflow.functions.text import split_lines, null_if_empty
from plyflow.operators.ordered import RunningTotal, scan
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.sequences import forward_asof_join
from plyflow.operators.skew import find_heavy_groups, salted_join
from plyflow.scratch import materialize


def scan_captures(captures: DataFrame) -> DataFrame:
    """Return one message per line, skipping lines of only spaces and tabs. ``seq`` is the zero-based line number."""
    return (
        captures.select(
            "capture_id",
            "fetched_ts",
            posexplode(split_lines(col("body"))).alias("seq", "payload"),
        )
        .filter(col("payload").rlike(r"[^ \t]"))
        .select(
            "capture_id",
            col("seq").cast("bigint"),
            col("fetched_ts").alias("ingest_ts"),
            "payload",
        )
    )


def captures_to_messages(captures: DataFrame) -> DataFrame:
    """Convert captured lines to messages, treating each capture as a separate feed."""
    return (
        scan_captures(captures)
        .withColumn("feed_id", col("capture_id").cast("string"))
        .drop("capture_id")
    )


def parse_listings(snapshots: DataFrame) -> DataFrame:
    """Parse snapshots that are JSON objects into a ``listed`` array of the channels with a ``gameId`` key.

    Entries are in document order. Each has a ``channel`` and a ``game_id`` (null unless it is a non-empty string).
    """
    payload = col("payload")

    def parse_entry(variant_entry: Column, raw_json: Column) -> Column:
        id_variant = json.get_path(variant_entry["value"], "gameId")
        game_id = when(
            json.is_string(id_variant),
            null_if_empty(get_json_object(raw_json, "$.gameId")),
        )
        return struct(
            variant_entry["key"].alias("channel"),
            game_id.alias("game_id"),
            id_variant.isNotNull().alias("has_key"),
        )

    def get_last_entry(name: Column) -> Column:
        return element_at(
            F.filter("entries", lambda entry: entry["channel"] == name), -1
        )

    # Variants sort their keys, so parse the channels as maps to preserve document order.
    variant_map = from_json(payload, "map<string,variant>")
    string_map = from_json(payload, "map<string,string>")
    # Deduplicate channels, keeping the first position and the last value.
    names = array_distinct("entries.channel")
    channels = when(
        size(names) < size("entries"), transform(names, get_last_entry)
    ).otherwise(col("entries"))
    return (
        json.with_parsed_json(snapshots, "_listing", payload, json.ANY_OBJECT_SCHEMA)
        .filter(col("_listing").isNotNull())
        .withColumn(
            "entries",
            zip_with(map_entries(variant_map), map_values(string_map), parse_entry),
        )
        .select(
            "snapshot_id",
            "feed_id",
            "polled_ts",
            F.filter(channels, lambda entry: entry["has_key"]).alias("listed"),
        )
    )


def explode_listed_games(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per channel, dropping channels without a game ID."""
    entries = listings.select("*", inline_outer("listed")).drop("listed", "has_key")
    return drop_incomplete_rows(entries, "game_id")


def pick_featured_game(snapshots: DataFrame) -> DataFrame:
    """Select the game from each snapshot's first channel, in document order, that has a ``gameId`` key.

    If that value is not a non-empty string, the snapshot is dropped, even if later channels have games.
    """
    return explode_listed_games(
        parse_listings(snapshots).withColumn("listed", F.slice("listed", 1, 1))
    )


def build_featured_messages(snapshots: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the valid lines of each featured game's next capture, numbered from 0 within each feed.

    Sequence offsets are computed on the featured-game rows from each capture's line count, so the lines
    themselves are shuffled only once, as one array per capture.
    """
    json.allow_duplicate_keys(captures.sparkSession)
    featured = pick_featured_game(snapshots).drop("channel")
    messages = F.filter(split_lines(col("body")), json.is_complete)
    parsed = captures.select(
        "capture_id", "game_id", "fetched_ts", messages.alias("messages")
    )
    parsed = materialize(parsed.withColumn("n_messages", array_size("messages")))
    matched = materialize(
        forward_asof_join(
            featured,
            parsed.drop("messages"),
            ["game_id"],
            "polled_ts",
            ["fetched_ts", "capture_id"],
        )
        .select(*featured.columns, "answer.capture_id", "answer.n_messages")
        .filter(col("n_messages") > 0)
    )
    with_offsets = scan(
        matched,
        ["feed_id"],
        ["polled_ts", "snapshot_id"],
        {"sent": RunningTotal(col("n_messages"))},
    )
    message_batches = salted_join(
        with_offsets,
        parsed.select("capture_id", "messages"),
        ["capture_id"],
        spread_by=["snapshot_id"],
        heavy=find_heavy_groups(matched, ["capture_id"]),
    )
    return message_batches.select(
        "*", posexplode("messages").alias("line", "payload")
    ).select(
        "feed_id",
        (col("sent") - col("n_messages") + col("line")).alias("seq"),
        "snapshot_id",
        "game_id",
        "payload",
    )
