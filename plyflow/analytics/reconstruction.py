"""Reconstruct each game's most complete move list from the fragments in all feeds.

1. Assign each move to a game using its own game ID, falling back to the header that starts its feed
   segment, then to the result that ends that segment.
2. Group a game's moves within each feed into *fetches* and drop resent duplicates. Only a restart from
   the first move starts a new fetch, so resumed and late fragments stay in the fetch they continue.
3. Use the longest fetch as the game's *backbone* (its reference sequence). Align other fetches on
   *anchors*, positions that occur exactly once in it, and fill in moves missing between two anchors,
   before the backbone or after it.
4. Infer a single move that is missing from all feeds, or has no notation, from the adjacent positions.

Moves are shuffled once by feed and once by game. Games with a single fetch need no further alignment,
so they skip step 3.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    transform,
    when,
)

from plyflow.functions.boards import (
    START_BOARD,
    infer_move,
    shown_mover,
    fen_to_squares,
)
from plyflow.functions.chess import by_color
from plyflow.functions.text import null_if_empty
from plyflow.operators.messages import decode_messages, is_kind
from plyflow.operators.ordered import (
    Lead,
    GroupTotal,
    ForwardFill,
    Lag,
    RunningTotal,
    RunningTotalWithReset,
    BackwardFill,
    scan,
)
from plyflow.operators.skew import salted_join
from plyflow.schemas import FEED_ORDER
from plyflow.scratch import materialize

# Positions in which black has not moved and white has advanced a single pawn or knight.
_AFTER_FIRST_MOVE_PATTERN = (
    r"\Arnbqkbnr/pppppppp/8/8/(8/[1-7]?[PN][1-7]?|[1-7]?P[1-7]?/8)/[^ ]*+(?! w)"
)

_FETCH_KEY = ("feed_id", "fetch")
_MOVE_COLUMNS = ("last_move", "fen", "wc", "bc", "feed_id", "seq")
_FETCH_COLUMNS = (
    "ingest_ts",
    "from_start",
    "fetch",
    "move_no",
    "gap_before",
    "gap_after",
)


def _assign_games(messages: DataFrame) -> DataFrame:
    """Return the moves whose game ID can be resolved, flagging a game's first move with ``from_start``."""
    is_start_position = is_kind("other") & col("fen").startswith(START_BOARD)
    is_first_move = is_kind("move") & col("fen").rlike(_AFTER_FIRST_MOVE_PATTERN)
    is_result = coalesce(col("status") != "started", lit(False))
    header_id = null_if_empty(col("id"))
    previous = col("before")

    def wrap_game_id(game_id: Column) -> Column:
        return struct(game_id.cast("string").alias("owner"))

    # A segment starts at a header, a starting position, or a first move preceded by neither.
    segment_start = (
        when(is_kind("header"), wrap_game_id(when(~is_result, header_id)))
        .when(is_start_position, wrap_game_id(previous["header_id"]))
        .when(
            is_first_move
            & (previous["kind"] == "move")
            & (previous["fen"] != col("fen")),
            wrap_game_id(lit(None)),
        )
    )
    # The lagged FEN is only compared with a first move's FEN, so blank the others to avoid storing them twice.
    first_move_fen = when(is_first_move, col("fen")).when(col("fen").isNotNull(), "")
    required_columns = [
        "feed_id",
        "seq",
        "ingest_ts",
        "kind",
        "id",
        "game_id",
        "status",
        "fen",
        "lm",
        "wc",
        "bc",
    ]
    segmented_messages = scan(
        decode_messages(messages)
        .filter(is_kind("header", "move") | is_start_position)
        .select(required_columns),
        ["feed_id"],
        ["seq"],
        {
            "before": Lag(
                "kind", first_move_fen.alias("fen"), header_id.alias("header_id")
            ),
            "closing": BackwardFill(
                when(is_kind("header"), wrap_game_id(when(is_result, header_id)))
            ),
        },
        {"stretch": ForwardFill(segment_start)},
        like=messages,
        stored=True,
    )
    return (
        segmented_messages.filter(is_kind("move"))
        .withColumns(
            {
                "game_id": coalesce(
                    null_if_empty(col("game_id")), "stretch.owner", "closing.owner"
                ),
                "last_move": col("lm"),
                "from_start": coalesce(
                    is_first_move | (previous["kind"] == "other"), lit(False)
                ),
            }
        )
        .filter(col("game_id").isNotNull())
        .select("game_id", "ingest_ts", "from_start", *_MOVE_COLUMNS)
    )


def _is_same_mover(neighbour: str) -> Column:
    """Check whether the adjacent move is by the same side, which indicates a missing move between them."""
    fen = col("fen")
    neighbour_fen = col(neighbour)["fen"]
    return coalesce(
        (neighbour_fen != fen) & (shown_mover(neighbour_fen) == shown_mover(fen)),
        lit(False),
    )


def _infer_from_boards() -> dict[str, Column]:
    """Build columns that compare consecutive positions to detect gaps and infer missing moves and notation."""
    is_first = col("before").isNull()
    previous_fen = when(is_first & col("from_start"), f"{START_BOARD} w").otherwise(
        col("before.fen")
    )
    color = shown_mover(col("fen"))
    last_move = col("last_move")
    has_gap = coalesce(
        shown_mover(previous_fen) == color, is_first & ~col("from_start")
    )
    boards = array(
        struct(
            fen_to_squares(previous_fen).alias("old"),
            fen_to_squares(col("fen")).alias("new"),
        )
    )

    def infer_move_for(mover: Column, reply: Column) -> Column:
        return transform(
            boards, lambda pair: infer_move(pair["old"], pair["new"], mover, reply)
        )[0]

    # Parse boards only for the few rows that need them.
    return {
        "has_gap": has_gap,
        "lost": when(has_gap, infer_move_for(_opponent(color), last_move)),
        "shown_move": when(
            last_move.isNull(), infer_move_for(color, lit(None).cast("string"))
        ),
    }


def _opponent(color: Column) -> Column:
    return by_color(color, lit("black"), lit("white"))


def _n_plies(missing_move: Column) -> Column:
    return 1 + missing_move.isNotNull().cast("int")


def _split_fetches(moves: DataFrame) -> DataFrame:
    """Deduplicate resent moves and add ``fetch`` (the fetch's first ``seq``), ``move_no`` and gap flags.

    Games with a single fetch are flagged ``is_finished``. Their ``ply`` and inferred columns are final,
    so their fetch columns are set to null.
    """

    def is_same_feed(neighbour: str) -> Column:
        return col(neighbour).isNotNull() & col(neighbour)["feed_id"].eqNullSafe(
            col("feed_id")
        )

    is_new = ~col("before").eqNullSafe(struct("feed_id", "fen", "last_move"))
    starts_fetch = is_new & (col("from_start") | ~is_same_feed("before"))
    inferred_columns = _infer_from_boards()
    numbered_moves = scan(
        moves,
        ["game_id"],
        FEED_ORDER,
        {"before": Lag("feed_id", "fen", "last_move"), "after": Lead("feed_id", "fen")},
        {
            "fetch": ForwardFill(when(starts_fetch, col("seq"))),
            "move_no": RunningTotalWithReset(is_new, restart=starts_fetch),
            "n_fetches": GroupTotal(starts_fetch),
            "ply": RunningTotal(when(is_new, _n_plies(inferred_columns["lost"]))),
        },
    )
    gap_flags = {
        "gap_before": _is_same_mover("before") & ~starts_fetch,
        "gap_after": _is_same_mover("after") & is_same_feed("after"),
    }
    is_single_fetch = col("n_fetches") == 1
    merge_columns = [
        when(~is_single_fetch, col(name)).alias(name) for name in _FETCH_COLUMNS
    ]
    return (
        numbered_moves.filter(is_new)
        .withColumns(gap_flags | inferred_columns)
        .select(
            "game_id",
            *_MOVE_COLUMNS,
            is_single_fetch.alias("is_finished"),
            "ply",
            *inferred_columns,
            *merge_columns,
        )
    )


def _select_longest_fetches(moves: DataFrame) -> DataFrame:
    """Select each game's longest fetch as its backbone."""
    fetches = moves.groupBy("game_id", *_FETCH_KEY).agg(
        count("*").alias("length"),
        bool_or("from_start").alias("from_start"),
        F.min("ingest_ts").alias("began"),
    )
    return fetches.groupBy("game_id").agg(
        F.max(struct("length", "from_start", "began", *_FETCH_KEY)).alias("backbone")
    )


def _find_gap_fills(aligned_moves: DataFrame) -> DataFrame:
    """Return the moves to insert after each backbone ``slot``, taking the longest run from any fetch."""
    anchor = col("anchor")
    previous_anchor = col("low")
    next_anchor = col("high")
    backbone_length = col("backbone.length")
    # Place a fragment with no anchors using its ingest time and whether it includes the start of the game.
    precedes_backbone = ~col("backbone.from_start") & (
        col("opened") | (col("ingest_ts") < col("backbone.began"))
    )
    start_slot = coalesce(previous_anchor["slot"], lit(0))
    move_no = col("move_no")
    slot = (
        when(
            previous_anchor.isNull() & next_anchor.isNull(),
            when(precedes_backbone, 0).when(~col("opened"), backbone_length),
        )
        .when(
            coalesce(next_anchor["slot"], backbone_length + 1) - start_slot == 1,
            start_slot,
        )
        # If both fetches are missing moves, only a move adjacent to a backbone gap can be placed.
        .when(
            next_anchor["gap_before"]
            & ~col("gap_after")
            & (col("high_no") == move_no + 1),
            next_anchor["slot"] - 1,
        )
        .when(
            previous_anchor["gap_after"]
            & ~col("gap_before")
            & (col("low_no") == move_no - 1),
            start_slot,
        )
    )
    window_columns = {
        "low": ForwardFill(anchor),
        "high": BackwardFill(anchor),
        "low_no": ForwardFill(when(anchor.isNotNull(), move_no)),
        "high_no": BackwardFill(when(anchor.isNotNull(), move_no)),
        "opened": ForwardFill(when(col("move_no") == 1, col("from_start"))),
    }
    candidates = materialize(
        scan(aligned_moves, _FETCH_KEY, ["seq"], window_columns)
        .withColumn("slot", slot)
        .filter(anchor.isNull() & col("slot").isNotNull())
    )
    longest_runs = (
        candidates.groupBy("game_id", "slot", *_FETCH_KEY)
        .count()
        .groupBy("game_id", "slot")
        .agg(F.max(struct("count", *_FETCH_KEY)).alias("best"))
        .select("slot", "best.feed_id", "best.fetch")
    )
    return salted_join(
        candidates, longest_runs, ["slot", *_FETCH_KEY], spread_by=["seq"]
    )


def _merge_fetches(moves: DataFrame) -> DataFrame:
    """Merge each game's backbone with gap fills from other fetches; ``slot`` and ``move_no`` define the move order."""
    with_backbone = materialize(
        salted_join(
            moves,
            materialize(_select_longest_fetches(moves)),
            ["game_id"],
            spread_by=FEED_ORDER,
        )
    )
    in_backbone = (col("feed_id") == col("backbone.feed_id")) & (
        col("fetch") == col("backbone.fetch")
    )
    backbone = with_backbone.filter(in_backbone).withColumns(
        {"slot": col("move_no"), "move_no": lit(0)}
    )
    anchors = (
        backbone.filter(col("fen").isNotNull())
        .groupBy("game_id", "fen")
        .agg(
            when(
                count("*") == 1, F.min(struct("slot", "gap_before", "gap_after"))
            ).alias("anchor")
        )
    )
    other_moves = with_backbone.filter(~in_backbone)
    aligned_moves = materialize(
        salted_join(
            other_moves, anchors, ["game_id", "fen"], spread_by=FEED_ORDER, how="left"
        )
    )
    notations = aligned_moves.groupBy("game_id", col("anchor.slot").alias("slot")).agg(
        F.min("last_move").alias("spelling")
    )
    filled_backbone = backbone.join(notations, ["game_id", "slot"], "left").withColumn(
        "last_move", coalesce("last_move", "spelling")
    )
    columns = ["game_id", "slot", "move_no", "from_start", *_MOVE_COLUMNS]
    return filled_backbone.select(columns).unionByName(
        _find_gap_fills(aligned_moves).select(columns)
    )


def _assign_ply_numbers(merged_moves: DataFrame) -> DataFrame:
    """Add ``ply`` and the columns inferred from board positions to the merged fetches."""
    inferred_columns = _infer_from_boards()
    passes = {"before": Lag("fen")}, {
        "ply": RunningTotal(_n_plies(inferred_columns["lost"]))
    }
    return scan(
        materialize(merged_moves), ["game_id"], ["slot", "move_no"], *passes
    ).withColumns(inferred_columns)


def _explode_plies(numbered_moves: DataFrame) -> DataFrame:
    """Emit one row per move, plus an extra row when a missing move was inferred before it."""
    has_inferred_move = col("lost").isNotNull()
    is_inferred = col("is_lost")
    color = shown_mover(col("fen"))
    return numbered_moves.withColumn(
        "is_lost", explode(array_distinct(array(has_inferred_move, lit(False))))
    ).select(
        "game_id",
        (col("ply") - is_inferred.cast("int")).alias("ply"),
        when(is_inferred, _opponent(color)).otherwise(color).alias("color"),
        when(is_inferred, col("lost"))
        .otherwise(coalesce("last_move", "shown_move"))
        .alias("last_move"),
        *[
            when(~is_inferred, col(name)).alias(name)
            for name in ("fen", "wc", "bc", *FEED_ORDER)
        ],
        (col("has_gap") & ~has_inferred_move).alias("follows_gap"),
    )


def reconstruct_games(messages: DataFrame) -> DataFrame:
    """Return one row per game and ``ply``, with the move, position, clocks and source message.

    Moves inferred entirely from board positions have no source message. ``follows_gap`` flags a move
    that follows an unfilled gap.
    """
    moves = materialize(_split_fetches(_assign_games(messages)))
    merged_moves = _merge_fetches(
        moves.filter(~col("is_finished")).select(
            "game_id", *_MOVE_COLUMNS, *_FETCH_COLUMNS
        )
    )
    return _explode_plies(moves.filter(col("is_finished"))).unionByName(
        _explode_plies(_assign_ply_numbers(merged_moves))
    )
