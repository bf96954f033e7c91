"""Frequency and outcome statistics for opening lines and board positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_replace,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from plyflow.functions.aggregates import last_non_null
from plyflow.functions.boards import fen_to_board
from plyflow.functions.chess import COLORS
from plyflow.functions.text import first_tokens
from plyflow.operators.enrich import forward_fill_headers
from plyflow.operators.exports import current_games, outcome, outcome_counts
from plyflow.operators.messages import classify_messages, decode_messages, is_kind
from plyflow.operators.ordered import Lead
from plyflow.operators.rows import drop_incomplete_rows
from plyflow.operators.skew import salted_join
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize

# The frequent-items sketch overcounts by at most 3.5 / 2**15 of all moves, about one in 9,400.
MAX_TRACKED_BOARDS = 24_576
MIN_SUPPORT = 0.0005
SKETCH_MERGE_TASKS = 256


def opening_tree(records: DataFrame, max_depth: int = 10) -> DataFrame:
    """Return each opening line of up to ``max_depth`` plies, with outcome counts and its share of the parent line."""
    games = current_games(
        records, outcome(), first_tokens(col("moves"), max_depth).alias("moves")
    )
    depth = col("depth")
    # Depth 0 is the empty root line shared by every game with a move; it is the parent of the first moves.
    lines = materialize(
        games.filter(array_size("moves") > 0)
        .withColumn("depth", explode(sequence(lit(0), array_size("moves"))))
        .groupBy(array_join(F.slice("moves", 1, depth), " ").alias("line"), "depth")
        .agg(count("*").alias("n_games"), *outcome_counts())
    )
    children = lines.filter(depth > 0).withColumn(
        "parent", regexp_replace("line", r"(\A| )[^ ]++\z", "")
    )
    parents = lines.select(
        col("line").alias("parent"), col("n_games").alias("parent_games")
    )
    return salted_join(children, parents, ["parent"], spread_by=["line"]).select(
        *lines.columns, (col("n_games") / col("parent_games")).alias("share_of_parent")
    )


def _filter_shared_positions(positions: DataFrame) -> DataFrame:
    """Drop positions that occur in only one game (the vast majority), comparing hashes only."""
    hashed = positions.withColumn("board_hash", xxhash64("board"))
    game_hash = xxhash64("game_id")
    shared = (
        hashed.groupBy("board_hash")
        .agg((F.min(game_hash) < F.max(game_hash)).alias("is_shared"))
        .filter("is_shared")
    )
    return salted_join(
        hashed,
        materialize(shared),
        ["board_hash"],
        spread_by=FEED_ORDER,
        how="left_semi",
    )


def position_explorer(messages: DataFrame) -> DataFrame:
    """Return each position reached in two or more games, with win counts and the reply played in the most games."""
    decoded = classify_messages(messages).withColumn(
        "board", when(is_kind("move"), fen_to_board(col("fen")))
    )
    events = materialize(
        forward_fill_headers(
            decoded,
            like=messages,
            after=Lead(when(is_kind("move"), col("lm")).alias("reply")),
        )
        .filter(col("header.id").isNotNull())
        .select(
            *FEED_ORDER,
            col("header.id").alias("game_id"),
            when(is_kind("header"), col("winner")).alias("winner"),
            "board",
            "after.reply",
        )
    )
    winners = (
        drop_incomplete_rows(events, "winner")
        .groupBy("game_id")
        .agg(last_non_null("winner").alias("winner"))
    )
    # Count each game once per distinct reply, and once under a null reply that holds the position's total.
    reply, n_games = col("reply"), col("n_games")
    position_replies = materialize(
        _filter_shared_positions(drop_incomplete_rows(events, "board"))
        .select("game_id", "board", explode(array(reply, lit(None))).alias("reply"))
        .distinct()
    )
    top_reply = F.min(when(reply.isNotNull(), struct(-n_games, reply, n_games)))
    win_columns = [f"{color}_wins" for color in COLORS]
    return (
        salted_join(
            position_replies, winners, ["game_id"], spread_by=["board"], how="left"
        )
        .groupBy("board", "reply")
        .agg(
            count("*").alias("n_games"),
            *[
                count_if(col("winner") == color).alias(f"{color}_wins")
                for color in COLORS
            ],
        )
        .groupBy("board")
        .agg(
            *[F.max(name).alias(name) for name in ("n_games", *win_columns)],
            top_reply["reply"].alias("top_reply"),
            coalesce(top_reply["n_games"], lit(0)).alias("top_reply_games"),
        )
        .filter(n_games >= 2)
    )


def approx_frequent_positions(messages: DataFrame) -> DataFrame:
    """Estimate which positions account for at least one in 2,000 moves, without shuffling the positions.

    Each task builds a fixed-size frequent-items sketch, which never underestimates counts. The sketches
    are merged in two stages so that no single task has to read them all.
    """
    boards = (
        decode_messages(messages)
        .filter(is_kind("move"))
        .select(fen_to_board(col("fen")).alias("board"))
    )
    max_tracked = lit(MAX_TRACKED_BOARDS)
    merged_sketch = (
        drop_incomplete_rows(boards, "board")
        .groupBy(spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", col("board"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("n_total"),
        )
        # Combining zero sketches fails, so group by a constant key: empty input then produces no groups.
        .groupBy(lit(True))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    board_counts = merged_sketch.select(
        inline(estimates).alias("board", "est_count"), "n_total"
    )
    return board_counts.filter(col("est_count") >= MIN_SUPPORT * col("n_total"))
