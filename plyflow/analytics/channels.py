"""Featured games in the channel listing, and collector coverage of those games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, min_by

from plyflow.operators.captures import parse_listings, explode_listed_games
from plyflow.operators.messages import decode_headers
from plyflow.operators.ordered import RowNumber, scan
from plyflow.scratch import materialize


def featured_coverage(
    snapshots: DataFrame, messages: DataFrame, captures: DataFrame
) -> DataFrame:
    """Count the distinct games per channel that were published, captured but not published, or missed."""
    listed = (
        explode_listed_games(parse_listings(snapshots))
        .select("channel", "game_id")
        .distinct()
    )
    published = decode_headers(messages).select(
        col("id").alias("game_id"), lit(True).alias("published")
    )
    captured = captures.select("game_id", lit(False).alias("published"))
    ingested = (
        published.unionByName(captured)
        .groupBy("game_id")
        .agg(bool_or("published").alias("published"))
    )
    return (
        listed.join(ingested, "game_id", "left")
        .groupBy("channel")
        .agg(
            count("*").alias("n_listed"),
            count_if("published").alias("n_published"),
            count_if(~col("published")).alias("n_captured"),
            count_if(col("published").isNull()).alias("n_missed"),
        )
        .withColumn("coverage", col("n_published") / col("n_listed"))
    )


def featured_game_intervals(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of a feed's consecutive parseable polls in which a channel featured the same game."""
    partition_keys = ["feed_id", "channel", "game_id"]
    polls = scan(
        parse_listings(snapshots),
        ["feed_id"],
        ["polled_ts", "snapshot_id"],
        {"poll_no": RowNumber()},
        like=snapshots,
    )
    listed_games = materialize(explode_listed_games(polls))
    # Gaps and islands: the difference between the two row numbers is constant across consecutive polls.
    interval_id = col("poll_no") - col("sighting_no")
    return (
        scan(listed_games, partition_keys, ["poll_no"], {"sighting_no": RowNumber()})
        .groupBy(*partition_keys, interval_id)
        .agg(
            min_by("snapshot_id", "poll_no").alias("first_snapshot_id"),
            F.min("polled_ts").alias("first_ts"),
            F.max("polled_ts").alias("last_ts"),
            count("*").alias("n_polls"),
        )
        .select(
            "feed_id",
            "channel",
            "first_snapshot_id",
            "game_id",
            "first_ts",
            "last_ts",
            "n_polls",
        )
    )
