"""Column expressions for text cleaning: trimming, tokenization, line splitting and number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

MISSING_PLACEHOLDER = "—"

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TOKEN_PATTERN = r"\S+"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase free-text input for comparison."""
    return lower(strip(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def dash_if_null(value: Column) -> Column:
    """Cast the value to a display string, replacing null with a dash."""
    return coalesce(value.cast("string"), lit(MISSING_PLACEHOLDER))


def split_tokens(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace. Null input returns null."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def first_tokens(text: Column, n: int) -> Column:
    """Return the first ``n`` tokens without splitting the rest of the text."""
    return split_tokens(regexp_extract(text, rf"\A(?:\s*+\S++){{0,{n}}}", 0))


def token_count(text: Column) -> Column:
    """Count the tokens, returning 0 for empty text and null for null input."""
    return array_size(split_tokens(text)).cast("bigint")


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing LF or CRLF endings."""
    return split(content, r"\r?\n")


def is_finite(number: Column) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def is_decimal(text: Column) -> Column:
    """Check whether the text is a valid decimal number. A plain cast would also accept ``12d`` and ``NaN``."""
    return text.rlike(_DECIMAL_PATTERN)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return when(is_decimal(text), finite_or_null(text.try_cast("double")))
