"""Transform typed game records from the site's export, which contains a new record for each update to a game."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from plyflow.functions.chess import COLORS

DRAWN_STATUSES = ("draw", "stalemate")


def newest_per_game(records: DataFrame) -> DataFrame:
    """Deduplicate by game, keeping the entire row with the highest ``record_id``, including null values."""
    value_columns = [name for name in records.columns if name != "id"]
    latest_record = max_by(struct(*value_columns), "record_id")
    return (
        records.groupBy("id")
        .agg(latest_record.alias("newest"))
        .select("id", "newest.*")
    )


def current_games(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from each game's latest record. They are evaluated before the shuffle."""
    return newest_per_game(
        records.filter(col("id").isNotNull()).select("id", "record_id", *columns)
    )


def player_name_columns() -> list[Column]:
    """Return the ``white_player`` and ``black_player`` columns, which are null for guests and computer players."""
    return [
        col(f"players.{color}.user.name").alias(f"{color}_player") for color in COLORS
    ]


def player_rating_columns() -> list[Column]:
    """Return the ``white_rating`` and ``black_rating`` columns."""
    return [col(f"players.{color}.rating").alias(f"{color}_rating") for color in COLORS]


def outcome() -> Column:
    """Return the ``outcome`` column: the winning colour, ``draw``, or null if the game has no result."""
    winner = col("winner")
    return (
        when(winner.isin(*COLORS), winner)
        .when(col("status").isin(*DRAWN_STATUSES), "draw")
        .alias("outcome")
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``white_wins``, ``black_wins`` and ``draws``."""
    aliases = {"white": "white_wins", "black": "black_wins", "draw": "draws"}
    return [
        count_if(col("outcome") == value).alias(name) for value, name in aliases.items()
    ]


def points(color: Column) -> Column:
    """Return the points scored by ``color``: 1, 0.5 or 0, or null if the game has no result."""
    return when(col("outcome") == "draw", 0.5).otherwise(
        (col("outcome") == color).cast("double")
    )


def get_head_to_head_games(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest version of each game between two distinct named players, with its ``outcome``."""
    games_df = current_games(records, *player_name_columns(), outcome(), *columns)
    return games_df.filter(col("white_player") != col("black_player"))


def unpivot_players(games_df: DataFrame) -> DataFrame:
    """Unpivot each game into one row per named player, with ``color``, ``player`` and ``opponent``."""
    players = {color: col(f"{color}_player") for color in COLORS}
    side_structs = [
        struct(
            lit(color).alias("color"),
            players[color].alias("player"),
            players[opponent_color].alias("opponent"),
        )
        for color, opponent_color in (COLORS, COLORS[::-1])
    ]
    unpivoted_df = games_df.select("*", inline(array(*side_structs))).drop(
        "white_player", "black_player"
    )
    return unpivoted_df.filter(col("player").isNotNull())
