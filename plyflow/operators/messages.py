"""Decode and classify feed messages.

A message's kind depends on which top-level keys are present, even if their values are null: a *header*
has ``id``, and a *move* is any other object with ``fen`` and ``lm``. Remaining objects are *other*, and
any payload that is not exactly one JSON object is *malformed*.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    localtimestamp,
    struct,
    to_json,
    when,
)

from plyflow.functions import json

# Maps each decoded column to its JSON path and type converter.
FIELDS = {
    "id": ("id", json.as_text),
    "game_id": ("game_id", json.as_text),
    "status": ("status.name", json.as_text),
    "winner": ("winner", json.as_text),
    "white_player": ("players.white.user.name", json.as_text),
    "white_rating": ("players.white.rating", json.as_integer),
    "black_player": ("players.black.user.name", json.as_text),
    "black_rating": ("players.black.rating", json.as_integer),
    "fen": ("fen", json.as_text),
    "lm": ("lm", json.as_text),
    "wc": ("wc", json.as_number),
    "bc": ("bc", json.as_number),
}
MESSAGE_KEYS = sorted({path.partition(".")[0] for path, _ in FIELDS.values()})


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching decoded messages of the given kinds."""
    return col("kind").isin(*kinds)


@cache
def _typed_fields() -> dict[str, Column]:
    message = col("_message")

    def get_field(path: str) -> Column:
        key, _, subpath = path.partition(".")
        return json.get_path(message[key], subpath) if subpath else message[key]

    kind = (
        when(message.isNull(), "malformed")
        .when(get_field("id").isNotNull(), "header")
        .when(get_field("fen").isNotNull() & get_field("lm").isNotNull(), "move")
        .otherwise("other")
    )
    return {"kind": kind} | {
        name: converter(get_field(path)) for name, (path, converter) in FIELDS.items()
    }


@cache
def _intact_text_fields() -> dict[str, Column]:
    text_paths = {
        name: path
        for name, (path, converter) in FIELDS.items()
        if converter is json.as_text
    }
    return {
        name: json.restore_non_ascii(col(name), col("payload"), path)
        for name, path in text_paths.items()
    }


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` once and add ``kind`` and the typed fields.

    A field that is missing or has the wrong type becomes null without affecting other fields. Fields that
    are not selected downstream are never converted.
    """
    parsed_df = json.with_parsed_json(
        messages, "_message", col("payload"), json.object_schema(MESSAGE_KEYS)
    )
    return (
        parsed_df.withColumns(_typed_fields())
        .withColumns(_intact_text_fields())
        .drop("_message")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep only headers and moves."""
    return decode_messages(messages).filter(is_kind("header", "move"))


def may_have_key(*keys: str) -> Column:
    """Return a cheap prefilter for payloads with any of these keys. It has no false negatives, even on escaped keys."""
    predicate = col("payload").contains("\\u")
    for key in keys:
        predicate = col("payload").contains(f'"{key}"') | predicate
    return predicate


def decode_headers(messages: DataFrame) -> DataFrame:
    """Decode only the headers. Most messages are moves, which are filtered out before parsing."""
    return decode_messages(messages.filter(may_have_key("id"))).filter(
        is_kind("header")
    )


def stamp_ingest_time(messages: DataFrame) -> DataFrame:
    """Default ``ingest_ts`` to the processing time where it is missing or null."""
    source_ts = col("ingest_ts") if "ingest_ts" in messages.columns else lit(None)
    return messages.withColumn("ingest_ts", coalesce(source_ts, localtimestamp()))


def encode_records(
    df: DataFrame, columns: Sequence[str], output_column: str = "payload"
) -> DataFrame:
    """Serialise ``columns`` to a compact JSON column. Null fields are kept, since keys determine the message kind."""
    return df.withColumn(
        output_column, to_json(struct(*columns), {"ignoreNullFields": "false"})
    )
