"""Column expressions for colours, winners and ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    pmod,
    substring,
    try_element_at,
    when,
)

from plyflow.functions.text import MISSING_PLACEHOLDER, normalize_text, dash_if_null

COLORS = ("white", "black")

# English and French spellings of each outcome in manually maintained result sheets.
WINNER_SPELLINGS = {
    "white": ("white", "blanc"),
    "black": ("black", "noir"),
    "draw": ("draw", "nulle", "null", "remis", "remise", "tie"),
}


def by_color(color: Column, white_value: Column, black_value: Column) -> Column:
    """Select the value for a colour, or null if the colour is neither ``white`` nor ``black``."""
    return when(color == "white", white_value).when(color == "black", black_value)


def side_of(label: Column) -> Column:
    """Map a free-text label to a colour using only its first letter, so ``blanc`` maps to black."""
    color_map = create_map(lit("w"), lit("white"), lit("b"), lit("black"))
    return when(label.isin(*COLORS), label).otherwise(
        try_element_at(color_map, substring(normalize_text(label), 1, 1))
    )


def normalize_winner(winner: Column) -> Column:
    """Normalize the text and map known spellings to ``white``, ``black`` or ``draw``. Null becomes an empty string."""
    normalized = coalesce(normalize_text(winner), lit(""))
    pairs = [
        (spelling, outcome)
        for outcome, spellings in WINNER_SPELLINGS.items()
        for spelling in spellings
    ]
    outcome_map = create_map(*[lit(item) for pair in pairs for item in pair])
    return coalesce(try_element_at(outcome_map, normalized), normalized)


def winning_color(winner: Column) -> Column:
    """Return the normalized winner if it is ``white`` or ``black``, otherwise null."""
    outcome = normalize_winner(winner)
    return when(outcome.isin(*COLORS), outcome)


def winner_label(winner: Column, white_player: Column, black_player: Column) -> Column:
    """Format the winner for the report: a colour icon and player name, a draw score, or a dash if unknown."""
    outcome = normalize_winner(winner)
    return (
        when(outcome == "white", concat(lit("⚪ "), dash_if_null(white_player)))
        .when(outcome == "black", concat(lit("⚫ "), dash_if_null(black_player)))
        .when(outcome == "draw", "½–½")
        .otherwise(MISSING_PLACEHOLDER)
    )


def expected_score(rating_diff: Column) -> Column:
    """Return the Elo expected score of a player rated ``rating_diff`` points above the opponent."""
    return 1 / (1 + F.pow(lit(10.0), -rating_diff / 400))


def band_from(rating: Column, width: int) -> Column:
    """Round a rating or rating difference down to a multiple of ``width``."""
    rating_long = rating.cast("bigint")
    return rating_long - pmod(rating_long, lit(width))
