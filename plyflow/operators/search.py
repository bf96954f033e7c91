"""Case-insensitive game lookup by id prefix.

Ids are indexed under each of their prefixes, which turns prefix matching into an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from plyflow.functions.text import normalize_text, null_if_empty
from plyflow.operators.report import format_game_cards
from plyflow.operators.skew import salted_join

CARD_COLUMNS = (
    "game_id",
    "white_player",
    "black_player",
    "status",
    "winner_pretty",
    "duration",
)


def _with_prefixes(games_df: DataFrame, min_length: int) -> DataFrame:
    lower_id = lower("game_id")
    exploded_df = games_df.withColumn(
        "_length", explode(sequence(lit(min_length), length(lower_id)))
    )
    return exploded_df.withColumn("prefix", left(lower_id, col("_length"))).drop(
        "_length"
    )


def _is_partial_match() -> Column:
    return col("prefix") != lower("game_id")


def find_games(report_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return the game card for each search ``term``, preferring an exact id match over a prefix match.

    Ties resolve to the smallest id, so a term containing only spaces matches the first game. A null or empty
    term matches nothing. Only the best match for each prefix is shuffled.
    """
    sort_key = struct(
        _is_partial_match().alias("partial"),
        "game_id",
        "status",
        "winner_pretty",
        "white_player",
        "black_player",
        "duration",
    )
    index_df = (
        _with_prefixes(format_game_cards(report_df), 0)
        .groupBy("prefix")
        .agg(F.min(sort_key).alias("best"))
    )
    terms_df = searches_df.select(
        "search_id", normalize_text(null_if_empty(col("term"))).alias("prefix")
    )
    best_match = col("best")
    return salted_join(
        terms_df, index_df, ["prefix"], spread_by=["search_id"], how="left"
    ).select(
        "search_id",
        when(best_match.isNull(), "none")
        .when(best_match["partial"], "prefix")
        .otherwise("exact")
        .alias("match_kind"),
        *[best_match[name].alias(name) for name in CARD_COLUMNS],
    )


def find_shortest_prefixes(df: DataFrame) -> DataFrame:
    """Find each game's shortest unique id prefix, falling back to the full id and the number of games it matches."""
    games_df = df.filter(col("game_id") != "").select("game_id").distinct()
    # A prefix with one match identifies its game, so no join back is needed. Full ids are kept as a fallback.
    candidates_df = (
        _with_prefixes(games_df, 1)
        .groupBy("prefix")
        .agg(count("*").alias("n_matches"), F.min(lower("game_id")).alias("lower_id"))
        .filter((col("n_matches") == 1) | (col("prefix") == col("lower_id")))
    )
    shortest_df = candidates_df.groupBy("lower_id").agg(
        F.min(struct("prefix", "n_matches")).alias("best")
    )
    return games_df.join(shortest_df, lower("game_id") == col("lower_id")).select(
        "game_id",
        "best.prefix",
        (col("best.n_matches") == 1).alias("is_unique"),
        "best.n_matches",
    )
