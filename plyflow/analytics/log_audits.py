"""Audits of the move log and the workbook: duplicate moves, missing results and conflicting results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from plyflow.functions.aggregates import last_non_null
from plyflow.functions.chess import winning_color
from plyflow.functions.dates import epoch_seconds, seconds_between
from plyflow.operators.exports import current_games
from plyflow.operators.games import group_by_game, compute_clock_durations
from plyflow.operators.ordered import ForwardFill, Lag, RunningTotal, scan
from plyflow.operators.skew import salted_join
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize

INACTIVITY_TIMEOUT_SECONDS = 60 * 60


def longest_fetch_per_game(move_log: DataFrame) -> DataFrame:
    """Return the moves of each game's longest fetch, with resends removed and numbered as ``ply``.

    A fetch is a contiguous run of one game's moves in a feed. Ties go to the last fetch in feed order.
    """
    move_content = struct("last_move", "wc", "bc")
    move_game_id = when(col("color").isNotNull(), col("game_id"))
    is_fetch_start = ~col("before.game").eqNullSafe(move_game_id)
    is_new_move = is_fetch_start | (col("before.content") != move_content)
    scanned = scan(
        move_log.select(*FEED_ORDER, "game_id", "color", "last_move", "wc", "bc"),
        ["feed_id"],
        ["seq"],
        {"before": Lag(move_game_id.alias("game"), move_content.alias("content"))},
        {
            "fetch": ForwardFill(when(is_fetch_start, col("seq"))),
            "kept_so_far": RunningTotal(is_new_move),
        },
    )
    moves = materialize(
        scanned.filter(move_game_id.isNotNull()).select(
            "game_id",
            *FEED_ORDER,
            "last_move",
            "wc",
            "bc",
            "fetch",
            "kept_so_far",
            is_new_move.alias("is_kept")
        )
    )
    longest_fetches = (
        moves.groupBy("game_id", "feed_id", "fetch")
        .agg(count("*").alias("n_rows"), F.min("kept_so_far").alias("kept_at_start"))
        .groupBy("game_id")
        .agg(F.max(struct("n_rows", "feed_id", "fetch", "kept_at_start")).alias("best"))
        .select("best.*")
    )
    ply = col("kept_so_far") - col("kept_at_start") + 1
    return salted_join(
        moves.filter("is_kept"),
        longest_fetches,
        ["feed_id", "fetch"],
        spread_by=["seq"],
    ).select("game_id", ply.alias("ply"), *FEED_ORDER, "last_move", "wc", "bc")


def unfinished_games(move_log: DataFrame) -> DataFrame:
    """Return games with no result that had been inactive for over an hour at the end of the log."""
    log_end = move_log.agg(epoch_seconds(F.max("timestamp"))).first()[0]
    inactive_seconds = lit(log_end) - epoch_seconds(col("last_ts"))
    return (
        group_by_game(move_log)
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            count("last_move").alias("total_moves"),
            count_distinct("feed_id").alias("n_feeds"),
            last_non_null("last_move").alias("last_move"),
            count_if(col("status") != "started").alias("n_results"),
        )
        .filter(
            (col("n_results") == 0) & (inactive_seconds > INACTIVITY_TIMEOUT_SECONDS)
        )
        .drop("n_results")
    )


def result_conflicts(move_log: DataFrame) -> DataFrame:
    """Return games with conflicting results or a restart after a result, with their published status and winner."""
    is_result = col("status") != "started"
    final_result = F.max(when(is_result, struct("place", "status", "winner")))
    last_start = F.max(when(~is_result, col("place")))
    return (
        group_by_game(
            move_log.filter(col("status").isNotNull() | col("winner").isNotNull()),
            "status",
            "winner",
        )
        .agg(F.max(struct(*FEED_ORDER)).alias("place"))
        .groupBy("game_id")
        .agg(
            count_if(is_result).alias("n_outcomes"),
            coalesce(last_start > final_result["place"], lit(False)).alias("reopened"),
            final_result["status"].alias("final_status"),
            final_result["winner"].alias("final_winner"),
            last_non_null("status", ["place"]).alias("published_status"),
            last_non_null("winner", ["place"]).alias("published_winner"),
        )
        .filter((col("n_outcomes") > 1) | col("reopened"))
    )


def reconcile_sheets(log_sheet: DataFrame, results_sheet: DataFrame) -> DataFrame:
    """Reconcile the log and results sheets, reporting the first discrepancy for each game in either sheet."""
    log_summary = group_by_game(log_sheet).agg(
        count("last_move").alias("logged_moves"),
        winning_color(last_non_null("winner", ["row_no"])).alias("logged_winner"),
    )
    results_summary = group_by_game(results_sheet).agg(
        count("*").alias("result_rows"),
        F.max("moves_noted").alias("noted_moves"),
        winning_color(F.max("winner_side")).alias("noted_winner"),
    )
    reconciliation_status = (
        when(col("logged_moves").isNull(), "no_rows")
        .when(col("result_rows").isNull(), "no_result")
        .when(col("result_rows") > 1, "repeated_result")
        .when(~col("noted_winner").eqNullSafe(col("logged_winner")), "winner_differs")
        .when(~col("noted_moves").eqNullSafe(col("logged_moves")), "moves_differ")
        .otherwise("ok")
    )
    return log_summary.join(results_summary, "game_id", "full").select(
        "game_id",
        coalesce("logged_moves", lit(0)).alias("logged_moves"),
        "logged_winner",
        coalesce("result_rows", lit(0)).alias("result_rows"),
        reconciliation_status.alias("verdict"),
    )


def duration_estimate_error(move_log: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the clock-based duration estimate with the actual elapsed time, per time control."""
    elapsed = seconds_between(col("created_at"), col("last_move_at")).cast("double")
    actual_durations = current_games(
        records,
        col("clock.initial").alias("clock_initial"),
        col("clock.increment").alias("clock_increment"),
        elapsed.alias("elapsed_sec"),
    )
    return (
        compute_clock_durations(move_log)
        .join(actual_durations, col("game_id") == col("id"))
        .filter(col("duration_sec").isNotNull() & (col("elapsed_sec") >= 0))
        .groupBy("clock_initial", "clock_increment")
        .agg(
            count("*").alias("n_games"),
            avg("duration_sec").alias("avg_estimate_sec"),
            avg("elapsed_sec").alias("avg_elapsed_sec"),
            avg(F.abs(col("duration_sec") - col("elapsed_sec"))).alias(
                "avg_abs_error_sec"
            ),
        )
    )
