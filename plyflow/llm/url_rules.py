"""URL filtering with allow and block rules, using only built-in Spark expressions.

Each rule is indexed by one token that every matching URL must contain, choosing the least frequent among the URLs.
Joining a URL's tokens to this index gives a small set of candidate rules, and only their regexes are evaluated.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from plyflow.llm.frames import enrich_from_lookup, materialize
from plyflow.operators.rows import literal_table

ALLOW, BLOCK = "allow", "block"
# Every URL gets this token, so rules with no literal token are evaluated against all URLs.
_MATCH_ALL_TOKEN = ""
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Exclude rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, rule)`` pairs. Load large rule sets from files instead."""
    return literal_table(spark, rules, "verdict: string, rule: string")


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the best matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``) and ``rule``, a host with an optional path such as
    ``example.com/en/``. A rule matches its host and all subdomains if its path is a prefix of the URL's path. ``*``
    matches any characters within the host or the path. The longest rule takes precedence; ties go to ``block``, then
    to the lexicographically first rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Returns one row per input row and overwrites existing columns with the four output names. A URL that is null or
    lacks ``://`` has an empty host and path. Rules that are null, empty or have an unknown verdict are ignored.
    """
    parsed_df = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    address = concat("host", "path")
    tokens_df = (
        parsed_df.select(address.alias("address"))
        .distinct()
        .withColumn("token", _explode_tokens(col("address"), _TOKEN_PATTERN))
    )
    candidates_df = tokens_df.join(index_rules(rules, tokens_df), "token")
    precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches_df = (
        candidates_df.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.min(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )
    # Force a sort-merge join: addresses compress so well that a large table could fall under the broadcast threshold.
    return enrich_from_lookup(
        parsed_df,
        materialize(best_matches_df).hint("merge"),
        {"address": address},
        lambda lookup: {
            "rule": lookup["rule"],
            "verdict": coalesce(lookup["verdict"], lit(default)),
        },
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    prefix_pattern = concat(host, when(path == "", "/").otherwise(path), lit("*"))
    rule_tokens_df = materialize(
        rules.filter((col("rule") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
            "rule",
            "verdict",
            _explode_tokens(prefix_pattern, _WHOLE_TOKEN_PATTERN).alias("token"),
        )
    )
    # Aggregate before joining to avoid skew: a token common to all URLs would otherwise join many rules in one task.
    counts_df = (
        url_tokens.groupBy("token").count().join(rule_tokens_df, "token", "left_semi")
    )
    sort_key = struct(
        col("token") == _MATCH_ALL_TOKEN, coalesce("count", lit(0)), "token"
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rarest_df = (
        rule_tokens_df.join(materialize(counts_df), "token", "left")
        .groupBy("rule", "verdict")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return materialize(
        rarest_df.select("rarest.token", "rule", "verdict", regex.alias("regex"))
    )


def _explode_tokens(text: Column, pattern: str) -> Column:
    return explode(
        array_union(
            regexp_extract_all(text, lit(pattern), 0), array(lit(_MATCH_ALL_TOKEN))
        )
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return regexp_replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard_regex
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
