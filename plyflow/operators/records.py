"""Parse and summarise JSON Lines game records and report their schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, StringType, StructType

from plyflow.functions import json
from plyflow.functions.text import token_count
from plyflow.scratch import materialize_and_measure

# Matches numbers whose formatting may change when JSON is parsed and reserialised.
_REFORMATTED_NUMBER_PATTERN = r"[:,\[]\s*+(-0|-?\d++[.eE])"


def split_records(
    lines_df: DataFrame, fields_ddl: str | None = None, verbatim: Column | None = None
) -> DataFrame:
    """Parse lines into one variant ``record`` per row. A line may hold an object or an array of objects.

    Blank lines are skipped, and any other line yields one null record. Keys and strings in the variant are
    escaped by ``json.escape_non_ascii``. ``fields_ddl`` declares fields to also parse into a ``written`` struct,
    where nested values are compact JSON in their original key order. For lines where ``verbatim`` is true,
    ``text`` holds each record's raw source text.
    """
    text, value = col("line_text"), col("_value")
    is_array = text.rlike(r"\A\s*\[")
    items = when(is_array, value.try_cast("array<variant>")).otherwise(array(value))
    all_objects = forall(
        "_items", lambda item: item.try_cast(json.ANY_OBJECT_SCHEMA).isNotNull()
    )
    # The generator stops the optimizer from inlining the escape expression and re-evaluating it at each use.
    escaped_df = lines_df.filter(text.rlike(r"\S")).withColumn(
        "_ascii", explode(array(json.escape_non_ascii(text)))
    )
    parsed_df = json.with_parsed_json(
        escaped_df, "_value", col("_ascii"), "variant"
    ).withColumn("_items", items)
    if fields_ddl:
        parsed_df = parsed_df.withColumn(
            "_written", from_json(text, f"array<struct<{fields_ddl}>>")
        )
    if verbatim is not None:
        raw_records = when(is_array, json.split_raw_members(text)).otherwise(
            array(json.without_margins(text))
        )
        parsed_df = parsed_df.withColumn("_text", when(verbatim, raw_records))
    records = when(all_objects, col("_items")).otherwise(
        array(lit(None).cast("variant"))
    )
    exploded_df = parsed_df.select("*", posexplode(records).alias("item_no", "record"))
    extra_names = [
        name for name in ("written", "text") if f"_{name}" in parsed_df.columns
    ]
    extras = [
        when(col("record").isNotNull(), get(f"_{name}", "item_no")).alias(name)
        for name in extra_names
    ]
    return exploded_df.select("line_no", "item_no", "record", *extras)


def extract_status_and_moves(
    lines_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Extract each record's ``status`` (as full JSON if not a string) and ``moves`` (null if not a string).

    A field omitted from the optional ``schema`` is null. A field it declares with a non-string type is parsed
    as that type and then converted to a string, with an array of moves joined by spaces.
    """
    record = col("record")
    types = {field.name: field.dataType for field in schema or ()}
    overrides = {
        name: types[name]
        for name in ("status", "moves")
        if not isinstance(types.get(name), StringType | None)
    }
    ddl_types = {"status": "string"} | {
        name: data_type.simpleString() for name, data_type in overrides.items()
    }
    records = split_records(
        lines_df,
        ",".join(map(":".join, ddl_types.items())),
        col("line_text").rlike(_REFORMATTED_NUMBER_PATTERN),
    )

    status = col("written.status")
    needs_raw_value = (
        col("text").isNotNull()
        & status.isNotNull()
        & ~json.is_string(json.get_path(record, "status"))
    )
    fields = {
        "status": when(
            needs_raw_value, json.get_raw_value(col("text"), "status")
        ).otherwise(status),
        "moves": json.as_text(json.get_path(record, "moves")),
    }
    for name, data_type in overrides.items():
        value = col("written")[name]
        if name == "moves" and isinstance(data_type, ArrayType):
            fields[name] = array_join(value.cast("array<string>"), " ")
        else:
            fields[name] = (
                value.cast("string")
                if isinstance(data_type, AtomicType)
                else to_json(value)
            )
    missing_fields = {
        name: lit(None).cast("string")
        for name in fields
        if schema is not None and name not in types
    }
    return records.withColumns(fields | missing_fields).select(*fields)


def games_by_status(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count records (not distinct games) per status, including the null status."""
    return records.groupBy("status").agg(count("*").alias("nb_games"), *extra_aggs)


def with_move_counts(records: DataFrame) -> DataFrame:
    """Add ``nb_moves`` (1 if the moves string contains a space, otherwise 0) and the actual ``move_count``."""
    moves = col("moves")
    is_array = isinstance(records.schema["moves"].dataType, ArrayType)
    return records.withColumns(
        {
            "nb_moves": moves.cast("string").contains(" ").cast("int"),
            "move_count": (
                array_size(moves).cast("bigint")
                if is_array
                else token_count(moves.cast("string"))
            ),
        }
    )


def avg_moves(records: DataFrame) -> DataFrame | None:
    """Return one row averaging ``nb_moves`` and ``move_count``, or None if there is no ``moves`` column.

    ``avg_moves`` is therefore the fraction of games with more than one move; ``avg_move_count`` is the mean
    game length.
    """
    if "moves" not in records.columns:
        return None
    return with_move_counts(records).agg(
        avg("nb_moves").alias("avg_moves"), avg("move_count").alias("avg_move_count")
    )


def _fields(value: Column) -> Column:
    """Cast a JSON object to a map of its fields. Any other JSON value becomes null."""
    return value.try_cast("map<string,variant>")


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer ``(name, type)`` for each top-level field. Mixed-type fields list every observed JSON type."""
    return (
        split_records(lines_df)
        .select(explode(_fields(col("record"))))
        .select("key", json.type_name(col("value")).alias("type"))
        .distinct()
        .groupBy(json.unescape_non_ascii(col("key")).alias("name"))
        .agg(array_join(sort_array(collect_set("type")), " or ").alias("type"))
    )


def preview_records(lines_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the full raw text of the first ``n`` records in file order."""
    # Only blank lines and empty arrays yield no record, so parsing the first n remaining lines is enough.
    is_empty = col("line_text").rlike(
        r"\A(\s*+|[ \t\r\n]*+\[[ \t\r\n]*+\][ \t\r\n]*+)\z"
    )
    head_df = split_records(
        lines_df.filter(~is_empty).orderBy("line_no").limit(n), verbatim=lit(True)
    )
    return (
        head_df.select("line_no", "item_no", col("text").alias("record"))
        .orderBy("line_no", "item_no")
        .limit(n)
    )


def build_schema_report(lines_df: DataFrame) -> DataFrame:
    """Report each field path and JSON type, with its record count and the first line it appears on.

    Records with the same schema have the same paths, so a single pass reduces them to one sample per schema.
    Only those samples are then flattened, one nesting level at a time.
    """
    level_df, totals = materialize_and_measure(
        split_records(lines_df)
        .filter(col("record").isNotNull())
        .groupBy(sha2(schema_of_variant("record"), 256).alias("shape"))
        .agg(
            count("*").alias("n_records"),
            F.min("line_no").alias("first_line"),
            first("record").alias("value"),
        )
        .withColumn("path", lit(None).cast("string")),
        records=F.sum("n_records"),
    )
    sample_columns = ("shape", "n_records", "first_line")
    level_dfs, metrics = [], {"objects": 1}
    while metrics["objects"]:
        level_df, metrics = materialize_and_measure(
            level_df.select(
                *sample_columns, "path", explode(_fields(col("value")))
            ).select(
                *sample_columns,
                concat_ws(".", "path", "key").alias("path"),
                json.type_name(col("value")).alias("json_type"),
                "value",
            ),
            objects=count_if(col("json_type") == "object"),
        )
        level_dfs.append(level_df.drop("value"))
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .withColumn("path", json.unescape_non_ascii(col("path")))
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("n_records").alias("n_records"),
            (F.sum("n_records") / (totals["records"] or 1)).alias("share"),
            F.min("first_line").alias("first_line"),
        )
    )
