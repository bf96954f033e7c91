"""Per-game archives of raw messages.

An archive is stored as one row per record: ``game_id``, a ``position`` struct that orders the game's
records, and ``payload``. Adding records to a game is therefore append-only. Archives are exported
as JSON arrays with one record per line, so an entire game never has to fit in a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    octet_length,
    rtrim,
    sort_array,
    struct,
    substr,
    when,
)

from plyflow.functions import json
from plyflow.functions.text import null_if_empty
from plyflow.operators.enrich import attach_game_context
from plyflow.operators.messages import decode_messages, is_kind, may_have_key
from plyflow.operators.ordered import Lead, ReverseRunningTotal, RunningTotal, scan
from plyflow.schemas import FEED_ORDER

# Maximum bytes of one game written by a single task. A typical game is about 100,000 times smaller.
PART_BYTES = 2**30


def archive_key(game_id: Column, header_id: Column) -> Column:
    """Return the record's ``game_id``, falling back to its ``id``. Empty strings are treated as null."""
    return coalesce(null_if_empty(game_id), null_if_empty(header_id))


def key_records_by_game(
    messages: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Build archive rows from messages that contain a game ID. Most moves have none and are dropped."""
    return (
        decode_messages(messages.filter(may_have_key("game_id", "id")))
        .select(
            archive_key(col("game_id"), col("id")).alias("game_id"),
            struct(*order_by).alias("position"),
            "payload",
        )
        .filter(col("game_id").isNotNull())
    )


def key_records_by_header(messages: DataFrame) -> DataFrame:
    """Build archive rows from all headers and moves, keyed by the game ID of the feed's latest header."""
    return (
        attach_game_context(messages, keep=["payload"])
        .filter(col("header.id") != "")
        .select(
            col("header.id").alias("game_id"),
            struct(*FEED_ORDER).alias("position"),
            "payload",
            is_kind("move").alias("is_move"),
        )
    )


def _collect_sorted_payloads() -> Column:
    return sort_array(collect_list(struct("position", "payload")))["payload"]


def collect_records(archive: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per game with its ordered ``records``, the record count and any extra aggregates.

    Each row holds an entire game. Use ``to_json_array_lines`` if a game's records may not fit in one row.
    """
    return archive.groupBy("game_id").agg(
        _collect_sorted_payloads().alias("records"),
        count("*").alias("n_records"),
        *extra_aggs
    )


def to_json_array_lines(
    archive: DataFrame, part_bytes: int = PART_BYTES, partitions: int | None = None
) -> DataFrame:
    """Return ``(game_id, line)`` rows, sorted so that each game's lines form one JSON array of its records.

    Each line is ``[`` or a comma followed by a record, and a game's last line ends with ``]``. A game stays in one
    partition unless it exceeds ``part_bytes``, in which case its array may span consecutive partitions.
    Spark coalesces small partitions unless ``partitions`` is set.
    """
    size = octet_length("payload")
    end_offset = col("bytes_so_far")
    scan_specs = {
        "bytes_so_far": RunningTotal(size),
        "next": Lead(lit(True).alias("exists")),
    }
    with_offsets = scan(
        archive.select("game_id", "position", "payload"),
        ["game_id"],
        ["position"],
        scan_specs,
    )
    prefix = when(end_offset == size, "[").otherwise(",")
    suffix = when(col("next").isNull(), "]").otherwise("")
    line = concat(prefix, "payload", suffix)
    lines = with_offsets.select("game_id", end_offset, line.alias("line"))
    range_keys = ("game_id", floor(end_offset / part_bytes))
    lines = (
        lines.repartitionByRange(partitions, *range_keys)
        if partitions
        else lines.repartitionByRange(*range_keys)
    )
    return lines.sortWithinPartitions("game_id", end_offset).drop("bytes_so_far")


def extract_record(line: Column) -> Column:
    """Extract the record from a line produced by ``to_json_array_lines``."""
    return rtrim(substr(line, lit(2)), lit("]"))


def parse_json_array_lines(lines: DataFrame) -> DataFrame:
    """Parse exported ``(array, line_no, line_text)`` rows into ``(game_id, position, record, n_records)``.

    Records with embedded line breaks span multiple lines, so record boundaries are detected by JSON nesting depth.
    """
    text = col("line_text")
    start_flag = (
        (col("depth") - json.depth_change(text) <= 1) & text.rlike(r"\A[\[,]")
    ).cast("int")
    running_counts = {
        "record_no": RunningTotal(start_flag),
        "from_here": ReverseRunningTotal(start_flag),
    }
    numbered = scan(
        lines,
        ["array"],
        ["line_no"],
        {"depth": RunningTotal(json.depth_change(text))},
        running_counts,
    )
    elements = (
        numbered.withColumns({"position": col("line_no"), "payload": text})
        .groupBy(
            "array",
            "record_no",
            (col("record_no") + col("from_here") - start_flag).alias("n_records"),
        )
        .agg(
            json.without_margins(
                extract_record(array_join(_collect_sorted_payloads(), "\n"))
            ).alias("payload")
        )
    )
    return key_records_by_game(elements, ["record_no", "n_records"]).selectExpr(
        "game_id",
        "position.record_no AS position",
        "payload AS record",
        "position.n_records",
    )
