"""Build and format the game report: each game's players, result and duration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from plyflow.functions.chess import winner_label
from plyflow.functions.clocks import format_duration
from plyflow.functions.text import dash_if_null
from plyflow.operators.games import summarize_games
from plyflow.operators.messages import encode_records
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.sheets import (
    clean_log_sheet,
    get_order_columns,
    select_result_columns,
)
from plyflow.operators.skew import salted_join


def build_game_report(
    log_sheet_df: DataFrame, results_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per game and matching result row, for games with at least one known player.

    Players and duration come from the log. Move count, status and winner come from the results and are blank
    for unmatched games. Both inputs may be hand-edited and should be materialised tables.
    """
    log_df = clean_log_sheet(log_sheet_df)
    games_df = summarize_games(log_df, get_order_columns(log_df)).filter(
        coalesce("white_player", "black_player").isNotNull()
    )
    outcomes_df = select_result_columns(
        log_df.select("game_id").limit(0) if results_df is None else results_df
    )
    outcomes_df = drop_incomplete_rows(outcomes_df, "game_id").withColumn(
        "_copy", monotonically_increasing_id()
    )
    return salted_join(
        outcomes_df, games_df, ["game_id"], spread_by=["_copy"], how="right"
    ).select(
        "game_id",
        "white_player",
        "black_player",
        "total_moves",
        "status",
        winner_label(col("winner"), col("white_player"), col("black_player")).alias(
            "winner_pretty"
        ),
        format_duration(col("duration_sec")).alias("duration"),
    )


def format_game_cards(report_df: DataFrame) -> DataFrame:
    """Format the report as display strings, replacing missing values with a dash."""
    return report_df.select(
        [dash_if_null(col(name)).alias(name) for name in report_df.columns]
    )


def to_json_cards(report_df: DataFrame) -> DataFrame:
    """Convert each report row to ``game_id`` and ``card``, a compact JSON object of its display strings."""
    return encode_records(
        format_game_cards(report_df), report_df.columns, "card"
    ).select("game_id", "card")
