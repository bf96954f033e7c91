"""Player analytics: leaderboards, retention, head-to-head records, streaks, sessions, rating history and move times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    try_divide,
    when,
)

from plyflow.functions.chess import COLORS, by_color
from plyflow.functions.clocks import mover_clock
from plyflow.functions.dates import week_start
from plyflow.functions.text import finite_or_null
from plyflow.operators.exports import (
    unpivot_players,
    current_games,
    get_head_to_head_games,
    outcome,
    points,
    player_name_columns,
)
from plyflow.operators.ordered import (
    Lead,
    ForwardFill,
    Lag,
    RowNumber,
    TrailingValues,
    scan,
)
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.sequences import SESSION_GAP_SECONDS, assign_sessions
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize

ROLLING_WINDOW_MOVES = 5


def weekly_leaderboard(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players per week and speed, ranked by most points, then fewest games, then name."""
    week = week_start(col("created_at")).alias("week_start")
    games = current_games(records, week, "speed", outcome(), *player_name_columns())
    scores = (
        unpivot_players(drop_incomplete_rows(games, "week_start", "outcome"))
        .groupBy("week_start", "speed", "player")
        .agg(
            count("*").alias("games"),
            count_if(col("outcome") == col("color")).alias("games_won"),
            F.sum(points(col("color"))).alias("points"),
        )
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("week_start", "speed").orderBy(
        desc("points"), "games", "player"
    )
    return scores.select(
        "week_start",
        "speed",
        row_number().over(rank_window).alias("place"),
        "player",
        "games",
        "games_won",
        "points",
    ).filter(col("place") <= top_n)


def player_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention by first-seen cohort, including the number of players returning after inactivity."""
    games = current_games(
        records, week_start(col("created_at")).alias("week"), *player_name_columns()
    )
    # The collected set is bounded by the number of calendar weeks, regardless of a player's game count.
    player_weeks = (
        unpivot_players(games).groupBy("player").agg(collect_set("week").alias("weeks"))
    )
    has_returned = (col("week") > col("cohort_week")) & ~array_contains(
        "weeks", date_sub("week", 7)
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        player_weeks.select(
            "weeks",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("n_active"), count_if(has_returned).alias("n_returned"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "n_active",
            "n_returned",
        )
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def head_to_head(records: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of opponents; ``player_a`` is the name that sorts first."""
    white = col("white_player")
    black = col("black_player")
    player_a = least(white, black)
    player_b = greatest(white, black)
    winner = by_color(col("outcome"), white, black)
    return (
        get_head_to_head_games(records, "created_at")
        .groupBy(player_a.alias("player_a"), player_b.alias("player_b"))
        .agg(
            count("*").alias("games"),
            count_if(winner == player_a).alias("a_wins"),
            count_if(winner == player_b).alias("b_wins"),
            count_if(col("outcome") == "draw").alias("draws"),
            count_if(col("outcome").isNull()).alias("undecided"),
            F.max("created_at").alias("last_played"),
        )
    )


def player_streaks(records: DataFrame) -> DataFrame:
    """Return each player's longest win streak, longest loss streak and current streak."""
    games = drop_incomplete_rows(
        get_head_to_head_games(records, "created_at"), "outcome", "created_at"
    )
    player_result = (
        when(col("outcome") == "draw", "draw")
        .when(col("outcome") == col("color"), "win")
        .otherwise("loss")
    )
    results = materialize(
        unpivot_players(games).select(
            "player", "created_at", "id", player_result.alias("result")
        )
    )
    result = col("result")
    game_no = col("game_no")
    streaks = scan(
        results,
        ["player"],
        ["created_at", "id"],
        {"before": Lag("result"), "game_no": RowNumber()},
        {"began": ForwardFill(when(~result.eqNullSafe(col("before.result")), game_no))},
    )
    streak_length = game_no - col("began") + 1
    return streaks.groupBy("player").agg(
        count("*").alias("games"),
        F.max(when(result == "win", streak_length).otherwise(0)).alias(
            "longest_win_streak"
        ),
        F.max(when(result == "loss", streak_length).otherwise(0)).alias(
            "longest_loss_streak"
        ),
        max_by(result, game_no).alias("current_outcome"),
        max_by(streak_length, game_no).alias("current_streak"),
    )


def player_sessions(records: DataFrame) -> DataFrame:
    """Sessionize each player's games, starting a new session after more than 30 minutes of inactivity."""
    games = current_games(
        records, "created_at", "last_move_at", "winner", *player_name_columns()
    )
    is_self_play = col("opponent").eqNullSafe(col("player"))
    is_win = when(is_self_play, col("winner").isin(*COLORS)).otherwise(
        col("winner") == col("color")
    )
    player_games = (
        unpivot_players(games.filter(col("last_move_at") >= col("created_at")))
        .filter(~is_self_play | (col("color") == "white"))
        .withColumns({"won": is_win, "opponent": nullif("opponent", "player")})
        .select("player", "created_at", "id", "last_move_at", "won", "opponent")
    )
    return (
        assign_sessions(
            player_games,
            ["player"],
            ["created_at", "id"],
            "last_move_at",
            SESSION_GAP_SECONDS,
        )
        .groupBy("player", col("session").alias("session_start"))
        .agg(
            F.max("last_move_at").alias("session_end"),
            count("*").alias("games"),
            count_if("won").alias("games_won"),
            count_distinct("opponent").alias("n_opponents"),
        )
    )


def rating_history(move_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history: one version per run of a player's consecutive moves at the same rating."""
    window_columns = {
        "before": Lag("rating"),
        "after": Lead("rating"),
        "row_no": RowNumber(),
    }
    moves = drop_incomplete_rows(move_log, "player", "rating").select(
        "player", "rating", "timestamp", *FEED_ORDER
    )
    numbered_moves = scan(moves, ["player"], ["timestamp", *FEED_ORDER], window_columns)
    # Keep only run boundaries: each run's first row, and a sentinel after the player's last row.
    rating_change = col("rating").cast("bigint") - col("before.rating")
    run = struct(
        "rating",
        col("timestamp").alias("valid_from"),
        rating_change.alias("rating_change"),
    )
    run_start = struct("row_no", run.alias("run"))
    end_sentinel = struct((col("row_no") + 1).alias("row_no"), lit(None).alias("run"))
    markers = array(
        when(~rating_change.eqNullSafe(0), run_start),
        when(col("after").isNull(), end_sentinel),
    )
    boundaries = materialize(
        drop_incomplete_rows(numbered_moves.select("player", inline(markers)), "row_no")
    )
    runs = scan(
        boundaries,
        ["player"],
        ["row_no"],
        {"version": RowNumber(), "next": Lead("row_no", "run")},
    )
    return runs.filter(col("run").isNotNull()).select(
        "player",
        "version",
        "run.rating",
        "run.valid_from",
        col("next.run.valid_from").alias("valid_to"),
        "run.rating_change",
        (col("next.row_no") - col("row_no")).alias("n_rows"),
    )


def clock_use(move_log: DataFrame) -> DataFrame:
    """Compute clock time remaining and used for each move that directly follows an opponent's move in the same game.

    Increments are ignored, so ``clock_used`` can be negative for a fast move.
    """
    previous, color = col("before"), col("color")
    follows_opponent_move = (
        color.isin(*COLORS)
        & previous["color"].isin(*COLORS)
        & (previous["color"] != color)
        & (previous["game_id"] == col("game_id"))
    )
    previous_clock = finite_or_null(by_color(color, previous["wc"], previous["bc"]))
    move_clocks = move_log.select(*FEED_ORDER, "game_id", "player", "color", "wc", "bc")
    return (
        scan(
            move_clocks,
            ["feed_id"],
            ["seq"],
            {"before": Lag("game_id", "color", "wc", "bc")},
        )
        .filter(follows_opponent_move)
        .select(
            *FEED_ORDER,
            "game_id",
            "player",
            "color",
            mover_clock().alias("clock_left"),
            (previous_clock - mover_clock()).alias("clock_used"),
        )
    )


def think_times(move_log: DataFrame) -> DataFrame:
    """Return ``clock_use`` with a five-move rolling average of time used per feed, game and color."""
    window_columns = {"recent": TrailingValues(col("clock_used"), ROLLING_WINDOW_MOVES)}
    windowed_moves = scan(
        materialize(clock_use(move_log)),
        ["feed_id", "game_id", "color"],
        ["seq"],
        window_columns,
    )
    non_null_times = array_compact("recent")
    total = aggregate(non_null_times, lit(0.0), lambda acc, x: acc + x)
    return windowed_moves.withColumn(
        "recent_avg_used", try_divide(total, array_size(non_null_times))
    ).drop("recent")
