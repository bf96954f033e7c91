"""Per-game aggregations of the move log: players, clocks, moves and results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from plyflow.functions.aggregates import last_non_null, value_with_sort_key
from plyflow.functions.chess import COLORS, winning_color
from plyflow.functions.clocks import (
    CLOCKS,
    clock_duration,
    clock_reading,
    game_duration,
    format_duration,
)
from plyflow.operators.ordered import RowNumber, scan
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.schemas import FEED_ORDER


def group_by_game(log_df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group log rows by ``game_id`` and any extra keys, excluding rows with a null ``game_id``."""
    return drop_incomplete_rows(log_df, "game_id").groupBy("game_id", *extra_keys)


def distinct_games(log_df: DataFrame) -> DataFrame:
    """Return the distinct game ids, including null."""
    return log_df.select("game_id").distinct()


def _mode_sort_key(*extra_columns: str) -> Column:
    """Build a sort key whose ``min`` is the most frequent player, breaking ties by ascending name."""
    return struct((-col("n_rows")).alias("rarity"), "player", *extra_columns)


def get_most_frequent_players(log_df: DataFrame) -> DataFrame:
    """Return the most frequent player name for each game and colour."""
    valid_df = drop_incomplete_rows(log_df, "player").filter(col("color").isin(*COLORS))
    counts_df = group_by_game(valid_df, "color", "player").agg(
        count("*").alias("n_rows")
    )
    return counts_df.groupBy("game_id", "color").agg(
        F.min(_mode_sort_key())["player"].alias("player")
    )


def pivot_players(sides_df: DataFrame) -> DataFrame:
    """Pivot from one row per side to one row per game. Missing player names are null."""
    players = [
        F.max(when(col("color") == color, col("player"))).alias(f"{color}_player")
        for color in COLORS
    ]
    return sides_df.groupBy("game_id").agg(*players)


def add_game_row_order(
    log_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Add ``row_order``, the zero-based row number within each game. Rows with a null ``game_id`` are dropped."""
    numbered_df = scan(
        drop_incomplete_rows(log_df, "game_id"),
        ["game_id"],
        order_by,
        {"row_order": RowNumber()},
    )
    return numbered_df.withColumn("row_order", col("row_order") - 1)


def _endpoint_clock_columns() -> list[Column]:
    return [
        col(endpoint)[clock].alias(f"{endpoint}_{clock}")
        for endpoint in ("start", "end")
        for clock in CLOCKS
    ]


def get_clock_endpoints(
    log_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return each game's first and last clock readings, using only rows that have both clocks."""
    reading = clock_reading(order_by)
    grouped = group_by_game(log_df.filter(reading.isNotNull()))
    return grouped.agg(
        F.min(reading).alias("start"), F.max(reading).alias("end")
    ).select("game_id", *_endpoint_clock_columns())


def compute_clock_durations(
    log_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Compute each game's ``duration_sec``, which is null if none of its rows has both clocks."""
    return group_by_game(log_df).agg(game_duration(order_by).alias("duration_sec"))


def compute_game_durations(log_df: DataFrame) -> DataFrame:
    """Compute each game's duration, along with its start and end clock readings and their row numbers."""
    reading = clock_reading(["row_order"])
    duration_sec = clock_duration(col("start"), col("end"))
    return (
        group_by_game(add_game_row_order(log_df))
        .agg(
            count("*").alias("n_rows"),
            F.min(reading).alias("start"),
            F.max(reading).alias("end"),
        )
        .select(
            "game_id",
            "n_rows",
            col("start.row_order").alias("start_row"),
            col("end.row_order").alias("end_row"),
            *_endpoint_clock_columns(),
            duration_sec.alias("duration_sec"),
            format_duration(duration_sec).alias("duration"),
        )
    )


def summarize_games(
    log_df: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Compute each game's players and duration in a single pass over the log, without a join."""
    reading = clock_reading(order_by)
    player_stats_df = group_by_game(log_df, "color", "player").agg(
        count("*").alias("n_rows"),
        F.min(reading).alias("start"),
        F.max(reading).alias("end"),
    )
    return player_stats_df.groupBy("game_id").agg(
        *[
            _most_frequent_player(color)["player"].alias(f"{color}_player")
            for color in COLORS
        ],
        clock_duration(F.min("start"), F.max("end")).alias("duration_sec"),
    )


def _most_frequent_player(color: str, *extra_columns: str) -> Column:
    return F.min(
        when(
            (col("color") == color) & col("player").isNotNull(),
            _mode_sort_key(*extra_columns),
        )
    )


def build_game_facts(log_df: DataFrame) -> DataFrame:
    """Build a fact table with one row per game: date, players, latest ratings, move count, result and duration."""
    reading = clock_reading(FEED_ORDER)
    player_stats_df = group_by_game(log_df, "color", "player").agg(
        count("*").alias("n_rows"),
        last_non_null("rating").alias("rating"),
        F.min("timestamp").alias("first_ts"),
        count("last_move").alias("total_moves"),
        F.max(value_with_sort_key("status")).alias("status"),
        F.max(value_with_sort_key("winner")).alias("winner"),
        F.min(reading).alias("start"),
        F.max(reading).alias("end"),
    )
    return player_stats_df.groupBy("game_id").agg(
        F.min("first_ts").cast("date").alias("game_date"),
        *[
            _most_frequent_player(color)["player"].alias(f"{color}_player")
            for color in COLORS
        ],
        *[
            _most_frequent_player(color, "rating")["rating"].alias(f"{color}_rating")
            for color in COLORS
        ],
        F.sum("total_moves").alias("total_moves"),
        F.max("status")["value"].alias("status"),
        F.max("winner")["value"].alias("winner"),
        clock_duration(F.min("start"), F.max("end")).alias("duration_sec"),
    )


def count_player_wins(log_df: DataFrame) -> DataFrame:
    """Count each player's games, wins and losses, once per side played. A game logged twice counts once."""
    side_structs = [
        struct(lit(color).alias("color"), col(f"{color}_player").alias("player"))
        for color in COLORS
    ]
    return (
        build_game_facts(log_df)
        .select(
            winning_color(col("winner")).alias("winner"), inline(array(*side_structs))
        )
        .filter(col("player").isNotNull())
        .groupBy("player")
        .agg(
            count("*").alias("games"),
            count_if(col("winner") == col("color")).alias("games_won"),
            count_if(col("winner") != col("color")).alias("games_lost"),
        )
    )


def game_records(log_df: DataFrame) -> DataFrame:
    """Build one export record per game, with all logged moves in order as a space-separated string."""
    moves = sort_array(collect_list(value_with_sort_key("last_move")))["value"]
    return (
        group_by_game(log_df)
        .agg(
            last_non_null("status").alias("status"),
            last_non_null("winner").alias("winner"),
            when(count("last_move") > 0, array_join(moves, " ")).alias("moves"),
        )
        .withColumnRenamed("game_id", "id")
    )
