"""Build the move log (``raw_data``) by enriching each move message with its game, colour and player.

Moves rarely include a game id, so it is forward-filled from the latest header in the same feed.
Colour is derived from the number of moves since that header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from plyflow.functions.chess import by_color
from plyflow.operators.messages import classify_messages, decode_headers, is_kind
from plyflow.operators.ordered import Fold, ForwardFill, RunningTotalWithReset, scan

HEADER_FIELDS = (
    "seq",
    "id",
    "status",
    "white_player",
    "white_rating",
    "black_player",
    "black_rating",
)
_NON_LOG_COLUMNS = (
    "payload",
    "fen",
    "id",
    "game_id",
    "white_player",
    "white_rating",
    "black_player",
    "black_rating",
)
FEED_CURSORS_SCHEMA = (
    "feed_id string, seq bigint, header struct<seq:bigint,id:string,status:string,"
    "white_player:string,white_rating:int,black_player:string,black_rating:int>, turn bigint"
)


def attach_game_context(
    messages: DataFrame,
    cursors: DataFrame | None = None,
    keep: Sequence[str] = (),
    **folds: Fold,
) -> DataFrame:
    """Decode the headers and moves, then add the game context described in ``forward_fill_headers``."""
    return forward_fill_headers(
        classify_messages(messages), messages, cursors, keep, **folds
    )


def forward_fill_headers(
    decoded_df: DataFrame,
    like: DataFrame,
    cursors: DataFrame | None = None,
    keep: Sequence[str] = (),
    **folds: Fold,
) -> DataFrame:
    """Add ``header`` (the feed's latest header) and ``turn`` (the number of moves since that header).

    Each header replaces the entire context, so a header without players resets them to null. ``cursors``
    holds each feed's last row from a previous run and is used to resume processing. Additional per-feed
    ``folds`` share the same shuffle, with block boundaries sampled from the raw messages in ``like``. The
    payload and any fields the log does not need are dropped before the shuffle unless listed in ``keep``.
    """
    events_df = decoded_df.withColumns(
        {
            "_header": when(is_kind("header"), struct(*HEADER_FIELDS)),
            "_turns": is_kind("move").cast("bigint"),
        }
    ).drop(*[name for name in _NON_LOG_COLUMNS if name not in keep])
    if cursors is not None:
        prior_state_df = cursors.withColumnsRenamed(
            {"header": "_header", "turn": "_turns"}
        )
        events_df = events_df.unionByName(prior_state_df, allowMissingColumns=True)
    context_folds = {
        "header": ForwardFill(col("_header")),
        "turn": RunningTotalWithReset(
            col("_turns"), restart=col("_header").isNotNull()
        ),
    }
    enriched_df = scan(
        events_df, ["feed_id"], ["seq"], context_folds | folds, like=like
    )
    return enriched_df.filter(col("kind").isNotNull()).drop("_header", "_turns")


def compute_feed_cursors(enriched_df: DataFrame, first: str = "seq") -> DataFrame:
    """Return the state needed to resume each feed: its latest ``seq``, ``header`` and ``turn``.

    ``first_seq`` is the minimum of the column named by ``first`` and marks where the feed's rows start.
    """
    latest_state = max_by(struct("seq", "header", "turn"), "seq")
    feeds_df = enriched_df.groupBy("feed_id").agg(
        latest_state.alias("last"), F.min(first).alias("first_seq")
    )
    return feeds_df.select("feed_id", "last.*", "first_seq")


def assign_move_color(enriched_df: DataFrame) -> DataFrame:
    """Add each move's ``color``, alternating from white after a header and from black before a feed's first header."""
    is_white = (col("turn") % 2 == 1) == col("header").isNotNull()
    return enriched_df.withColumn(
        "color", when(is_kind("move"), when(is_white, "white").otherwise("black"))
    )


def attribute_player(df: DataFrame) -> DataFrame:
    """Add ``player`` and ``rating`` from the latest header, based on each move's colour."""
    header = col("header")
    return df.withColumns(
        {
            name: by_color(
                col("color"), header[f"white_{name}"], header[f"black_{name}"]
            )
            for name in ("player", "rating")
        }
    )


def project_log_rows(enriched_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project enriched messages to the log schema: headers hold the result, moves hold the player and move."""
    return attribute_player(assign_move_color(enriched_df)).select(
        "feed_id",
        "seq",
        col("ingest_ts").alias("timestamp"),
        col("header.id").alias("game_id"),
        "player",
        "rating",
        when(is_kind("move"), col("lm")).alias("last_move"),
        "color",
        "wc",
        "bc",
        when(is_kind("header"), col("status")).alias("status"),
        when(is_kind("header"), col("winner")).alias("winner"),
        *extra_columns,
    )


def extract_rows(messages: DataFrame) -> DataFrame:
    """Build the move log, with one row per header or move. Duplicates are retained."""
    return project_log_rows(attach_game_context(messages))


def header_rows(messages: DataFrame) -> DataFrame:
    """Build log rows for headers only. Each header provides its own context, so no window is needed."""
    header_context = {"header": struct(*HEADER_FIELDS), "turn": lit(0)}
    return project_log_rows(decode_headers(messages).withColumns(header_context))
