"""Strict, typed JSON parsing using Spark's variant type.

``from_json`` can't distinguish a null value from a missing key, coerces numbers to strings and ignores content
after the first value. Message classification depends on those distinctions, so messages are parsed into
variants instead: a missing key is SQL null, and a key with a null value is a variant null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    format_string,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    trim,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
)

from plyflow.functions.text import finite_or_null, is_decimal

# Casting a variant to this type copies no data and returns null for non-objects.
ANY_OBJECT_SCHEMA = "struct<_:boolean>"

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value. They are valid JSON, but rejected by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_values(text: Column, value_type: str) -> Column:
    """Parse the entire text as comma-separated JSON values, or return null if it has any other content."""
    # The parser stops after the first value, so wrap the text in brackets to make it consume all input.
    # An unmatched "]" would close the array early, so the few inputs containing "]" are also validated in braces.
    is_balanced = (
        ~text.contains("]")
        | json_object_keys(concat(lit('{"":'), text, lit("}"))).isNotNull()
    )
    parsed = try_parse_json(concat(lit("["), text, lit("]")))
    return when(is_balanced, parsed.try_cast(f"array<{value_type}>"))


def is_complete(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Never returns null."""
    return array_size(_parse_values(text, ANY_OBJECT_SCHEMA)).eqNullSafe(1)


def object_schema(keys: Sequence[str]) -> str:
    """Build a struct schema that reads the given object keys as variants. Non-objects are read as null."""
    return "struct<" + ",".join(f"`{key}`:variant" for key in keys) + ">"


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, value_type: str
) -> DataFrame:
    """Add column ``col_name`` with the text parsed as ``value_type``, or null unless it is exactly one JSON value.

    The value is produced by a generator to block predicate pushdown, which would make each downstream filter
    parse the text again.
    """
    allow_duplicate_keys(df.sparkSession)
    values = col("_values")
    return (
        df.withColumn("_values", _parse_values(text, value_type))
        .withColumn(col_name, explode_outer(when(array_size(values) == 1, values)))
        .drop("_values")
    )


def get_path(value: Column, path: str) -> Column:
    """Return the nested variant at a dotted path, or null if the path does not exist."""
    return try_variant_get(value, f"$.{path}", "variant")


def type_name(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    type_names = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_by_prefix = create_map(
        *[lit(item) for pair in type_names.items() for item in pair]
    )
    json_type = try_element_at(
        type_by_prefix, substring(schema_of_variant(value), 1, 3)
    )
    return when(value.isNotNull(), coalesce(json_type, lit("number")))


def is_string(value: Column) -> Column:
    """Check whether the variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def as_text(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null.

    Non-ASCII characters may be corrupted; see ``restore_non_ascii``.
    """
    return when(is_string(value), value.cast("string"))


def restore_non_ascii(text: Column, document: Column, path: str) -> Column:
    """Re-extract an ``as_text`` result from the source JSON document if it contains non-ASCII characters.

    Spark decodes a variant's strings in the JVM's default charset, which up to Java 17 depends on the
    executor's locale and is often not UTF-8.
    """
    return when(
        octet_length(text) > length(text), get_json_object(document, f"$.{path}")
    ).otherwise(text)


def as_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number or numeric string, otherwise null."""
    is_integer = schema_of_variant(value) == "BIGINT"
    number = value.try_cast("double")
    return when(is_integer, number).when(
        is_decimal(value.cast("string")), finite_or_null(number)
    )


def split_raw_members(container: Column) -> Column:
    """Split a valid JSON array into its elements, or a valid object into its ``"key": value`` pairs, verbatim.

    Spark's parsers all normalize numbers and escapes, so this scans the raw text instead, which is much slower.
    """

    def scan_token(state: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        depth = state["depth"]
        offset = state["read"] + length(token)
        is_boundary = (is_open & (depth == 0)) | (
            (is_close | (token == ",")) & (depth == 1)
        )
        boundaries = when(is_boundary, array_append(state["cuts"], offset)).otherwise(
            state["cuts"]
        )
        return _scan_state(
            depth + is_open.cast("int") - is_close.cast("int"), offset, boundaries
        )

    def split_at(boundaries: Column) -> Column:
        members = transform(
            boundaries,
            lambda pos, i: substring(
                container, pos + 1, get(boundaries, i + 1) - pos - 1
            ),
        )
        return F.filter(transform(members, without_margins), lambda text: text != "")

    tokens = regexp_extract_all(
        container, lit(rf'[\[\]{{}},]|(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++'), 0
    )
    initial_state = _scan_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate(
        tokens, initial_state, scan_token, lambda state: split_at(state["cuts"])
    )


def _scan_state(depth: Column, offset: Column, boundaries: Column) -> Column:
    return struct(depth.alias("depth"), offset.alias("read"), boundaries.alias("cuts"))


def without_margins(text: Column) -> Column:
    return trim(text, lit(" \t\r\n"))


def depth_change(line: Column) -> Column:
    """Return the net change in nesting depth across a line of valid JSON."""
    without_strings = regexp_replace(line, _STRING_PATTERN, "")
    return regexp_count(without_strings, lit(r"[\[{]")) - regexp_count(
        without_strings, lit(r"[\]}]")
    )


def get_raw_value(document: Column, key: str) -> Column:
    """Return the last value of a key in a valid object as compact JSON, preserving number formatting."""

    def normalize_token(token: Column) -> Column:
        json_array = to_json(from_json(format_string("[%s]", token), "array<string>"))
        return when(token.startswith('"'), trim(json_array, lit("[]"))).otherwise(token)

    pairs = F.filter(
        split_raw_members(document),
        lambda pair: json_object_keys(format_string("{%s}", pair))[0] == key,
    )
    tokens = regexp_extract_all(
        try_element_at(pairs, lit(-1)), lit(rf'{_STRING_PATTERN}|[^"\s]++'), 0
    )
    return regexp_replace(
        array_join(transform(tokens, normalize_token), ""), rf"\A{_STRING_PATTERN}:", ""
    )


def escape_non_ascii(document: Column) -> Column:
    """Escape JSON so that its keys and strings parse to ASCII, which variants preserve in any locale.

    Non-ASCII characters and the percent sign are percent-encoded. Use ``unescape_non_ascii`` to decode them.
    """
    bytes_escaped = url_decode(
        regexp_replace(url_encode(document), "%([89A-F].|25)", "%25$1")
    )
    unicode_escaped = regexp_replace(
        bytes_escaped,
        r"(?<!\\)((?:\\\\)*+)\\u(?=0025|(?!00[0-7])\p{XDigit}{4})",
        "$1%u",
    )
    return when(document.rlike(r"[^\x00-\x7F]|%|\\u"), unicode_escaped).otherwise(
        document
    )


def unescape_non_ascii(text: Column) -> Column:
    """Decode a key or string that was parsed from the output of ``escape_non_ascii``."""
    json_array = replace(
        replace(to_json(array(text)), lit("%u"), lit("\\u")), lit("+"), lit("%2B")
    )
    return from_json(url_decode(json_array), "array<string>")[0]
