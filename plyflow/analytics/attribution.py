"""Detect and repair moves that turn counting attributed to the wrong game, colour or player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from plyflow.functions.boards import shown_mover
from plyflow.functions.chess import by_color
from plyflow.functions.text import null_if_empty
from plyflow.operators import enrich
from plyflow.operators.messages import classify_messages, is_kind
from plyflow.operators.ordered import ForwardFill, Lag, scan
from plyflow.operators.rows import conform_to_schema
from plyflow.schemas import FEED_ORDER, RAW_DATA
from plyflow.scratch import materialize


def detect_color_mismatches(messages: DataFrame) -> DataFrame:
    """Count each game's moves whose inferred colour disagrees with the FEN, and locate the first mismatch."""
    decoded = classify_messages(messages).withColumn("shown", shown_mover(col("fen")))
    is_mismatch = col("color") != col("shown")
    return (
        enrich.assign_move_color(enrich.forward_fill_headers(decoded, like=messages))
        .withColumn("game_id", col("header.id"))
        .filter(col("game_id").isNotNull() & is_mismatch.isNotNull())
        .groupBy("game_id")
        .agg(
            count("*").alias("n_checked"),
            count_if(is_mismatch).alias("n_drifted"),
            *[
                F.min(when(is_mismatch, struct(*FEED_ORDER)))[name].alias(
                    f"first_{name}"
                )
                for name in FEED_ORDER
            ],
        )
    )


def reattribute_late_moves(messages: DataFrame) -> DataFrame:
    """Return moves whose game id differs from the preceding header's, with the corrected colour and player."""
    is_misattributed = (col("game_id") != "") & ~col("game_id").eqNullSafe(
        col("header.id")
    )
    headers_and_late_moves = materialize(
        enrich.attach_game_context(messages, keep=["id", "game_id", "fen"])
        .filter(when(is_kind("header"), col("id") != "").otherwise(is_misattributed))
        .select(
            *FEED_ORDER,
            col("header.id").alias("counted_game_id"),
            when(is_kind("header"), col("id"))
            .otherwise(col("game_id"))
            .alias("game_id"),
            col("lm").alias("last_move"),
            shown_mover(col("fen")).alias("color"),
            when(is_kind("header"), col("header")).alias("header"),
        )
    )
    game_header = col("own_header")
    return (
        scan(
            headers_and_late_moves,
            ["feed_id", "game_id"],
            ["seq"],
            {"own_header": ForwardFill(col("header"))},
        )
        .filter(col("header").isNull())
        .withColumns(
            {
                "header_seq": game_header["seq"],
                "player": by_color(
                    col("color"),
                    game_header["white_player"],
                    game_header["black_player"],
                ),
            }
        )
        .drop("header", "own_header")
    )


def repair_move_log(messages: DataFrame) -> DataFrame:
    """Build the move log, preferring values in the message payload over those inferred by turn counting.

    A move's game and colour come from its own game id and FEN when present. Its player comes from that
    game's latest header with at least one player, and consecutive duplicate moves are dropped.
    The result has the ``raw_data`` schema, so every statistic and the report can run on it.
    """
    is_move = is_kind("move")
    enriched = enrich.attach_game_context(
        messages, keep=["game_id", "fen"]
    ).withColumns(
        {
            "own_game": when(is_move, null_if_empty(col("game_id"))),
            "own_color": when(is_move, shown_mover(col("fen"))),
            "played": when(is_move & col("fen").isNotNull(), struct("fen", "lm")),
        }
    )
    inferred_log = enrich.project_log_rows(
        enriched, "own_game", "own_color", "played", "header"
    )
    corrections = {
        "game_id": coalesce("own_game", "game_id"),
        "color": coalesce("own_color", "color"),
    }
    is_player_header = (
        col("color").isNull()
        & coalesce("header.white_player", "header.black_player").isNotNull()
    )
    scan_columns = {
        "known": ForwardFill(when(is_player_header, col("header"))),
        "before": Lag("played"),
    }
    corrected = scan(
        materialize(inferred_log.withColumns(corrections)),
        ["feed_id", "game_id"],
        ["seq"],
        scan_columns,
    )
    is_resend = coalesce(col("played") == col("before.played"), lit(False))
    return conform_to_schema(
        enrich.attribute_player(
            corrected.filter(~is_resend).withColumn("header", col("known"))
        ),
        RAW_DATA,
    )
