"""Data quality audits of the message feeds: volume, malformed messages and completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_xor,
    bool_or,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from plyflow.functions.text import split_tokens
from plyflow.operators.enrich import attach_game_context
from plyflow.operators.exports import current_games
from plyflow.operators.messages import decode_messages, is_kind
from plyflow.operators.ordered import PrecedingMax, Lag, RunningTotal, scan
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize


def quality_profile(messages: DataFrame) -> DataFrame:
    """Count each feed's messages by kind, moves before the first header, resends and out-of-order timestamps."""
    # Shuffle a digest instead of the payload, which can be tens of kilobytes.
    message_digests = decode_messages(messages).select(
        *FEED_ORDER,
        "ingest_ts",
        "kind",
        unhex(sha2("payload", 256)).alias("digest"),
        octet_length("payload").cast("bigint").alias("n_bytes"),
    )
    scan_columns = {
        "n_headers": RunningTotal(is_kind("header")),
        "before": Lag("digest"),
        "latest_ts": PrecedingMax(col("ingest_ts")),
    }
    kind_by_metric = {
        "n_malformed": "malformed",
        "n_headers": "header",
        "n_moves": "move",
        "n_other": "other",
    }
    return (
        scan(message_digests, ["feed_id"], ["seq"], scan_columns, like=messages)
        .groupBy("feed_id")
        .agg(
            count("*").alias("n_messages"),
            *[
                count_if(is_kind(kind)).alias(name)
                for name, kind in kind_by_metric.items()
            ],
            count_if(is_kind("move") & (col("n_headers") == 0)).alias("n_orphans"),
            count_if(col("digest") == col("before.digest")).alias("n_resent"),
            count_if(col("ingest_ts") < col("latest_ts")).alias("n_late"),
            F.max("n_bytes").alias("max_payload_bytes"),
        )
    )


def feed_segments(messages: DataFrame) -> DataFrame:
    """Aggregate each header and the moves after it into one row. Moves before a feed's first header are segment 0."""
    return (
        attach_game_context(messages, segment_no=RunningTotal(is_kind("header")))
        .groupBy(
            "feed_id",
            "segment_no",
            col("header.id").alias("game_id"),
            col("header.status").alias("status"),
        )
        .agg(
            count_if(is_kind("move")).alias("n_moves"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _move_hash(ply: Column, move: Column) -> Column:
    return xxhash64(ply.cast("bigint"), move)


def _list_hash(moves: Column) -> Column:
    hashes = transform(moves, lambda move, index: _move_hash(index + 1, move))
    return aggregate(hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))


def feed_completeness(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the segment of moves after each game header with the moves in that game's exported record.

    Move lists are compared by length and by a 64-bit XOR of their (ply, move) hashes. XOR is
    order-independent, so a segment never has to be collected into a single list.
    """
    move_hash = when(is_kind("move"), _move_hash(col("turn"), col("lm"))).otherwise(0)
    segment_checksums = materialize(
        attach_game_context(messages)
        .filter(col("header.id").isNotNull())
        .groupBy(col("header.id").alias("game_id"), "feed_id", "header.seq")
        .agg(
            struct(
                F.max("turn").alias("length"), bit_xor(move_hash).alias("hash")
            ).alias("run")
        )
        .select("game_id", "run")
        .distinct()
    )
    exported = current_games(records, "moves").select(
        col("id").alias("game_id"), "moves"
    )

    def prefix_checksum(length_col: str) -> Column:
        prefix = F.slice("moves", 1, least(length_col, "record_moves").cast("int"))
        return struct(col(length_col).alias("length"), _list_hash(prefix).alias("hash"))

    # Match each game's segments against both the full record and the record truncated to the longest segment.
    expected_checksums = (
        segment_checksums.groupBy("game_id")
        .agg(F.max("run.length").alias("seen_moves"))
        .join(exported, "game_id", "left")
        .withColumn("moves", split_tokens(col("moves")))
        .withColumn("record_moves", array_size("moves").cast("bigint"))
        .withColumn(
            "run",
            explode(
                array(prefix_checksum("record_moves"), prefix_checksum("seen_moves"))
            ),
        )
    )
    is_matched = col("found")
    return (
        expected_checksums.join(
            segment_checksums.withColumn("found", lit(True)), ["game_id", "run"], "left"
        )
        .groupBy("game_id", "seen_moves", "record_moves")
        .agg(
            when(col("record_moves").isNull(), "no_record")
            .when(
                bool_or(is_matched & (col("run.length") == col("record_moves"))),
                "complete",
            )
            .when(col("seen_moves") == 0, "nothing_seen")
            .when(bool_or(is_matched), "cut")
            .otherwise("differs")
            .alias("verdict")
        )
    )
