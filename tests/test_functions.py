"""Edge-case tests for column expressions. Malformed strings are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from plyflow.functions import boards, chess, clocks, text
from tests.support import make_df


def apply_column_function(spark, function, value_type, values):
    df = make_df(spark, f"place int, value {value_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


CASES = {
    "strip": (
        text.strip,
        "string",
        {"  a b\t \n": "a b", " \u0085": "", "​a": "​a", None: None},
    ),
    "decimal_number": (
        text.decimal_number,
        "string",
        {"13": 13, "+13": 13, "-.5": -0.5, "7.": 7, "1.3e+01": 13}
        | dict.fromkeys(
            [
                "",
                "x",
                "12d",
                "NaN",
                "Infinity",
                "1e999",
                "12,5",
                "1:05",
                "0x1p3",
                "13\n",
                "٣",
                None,
            ]
        ),
    ),
    "token_count": (
        text.token_count,
        "string",
        {"": 0, " \t": 0, " a\tb\x0bc\n": 3, "a b": 1, None: None},
    ),
    "first_tokens": (
        lambda value: text.first_tokens(value, 2),
        "string",
        {"  a \t b c": ["a", "b"], "a ": ["a"], "": [], None: None},
    ),
    "format_duration": (
        clocks.format_duration,
        "double",
        {
            0.0: "00:00",
            2.5: "00:02",
            3.5: "00:04",
            59.5: "01:00",
            6005.0: "100:05",
            float("nan"): None,
            None: None,
        },
    ),
    "normalize_winner": (
        chess.normalize_winner,
        "string",
        {
            " Blanc\t": "white",
            "NOIR": "black",
            "remise": "draw",
            "null": "draw",
            "Other": "other",
            None: "",
        },
    ),
    "winner_label": (
        lambda value: chess.winner_label(value, lit("ana"), lit(None)),
        "string",
        {"white": "⚪ ana", "black": "⚫ —", "tie": "½–½", "1-0": "—", None: "—"},
    ),
    "side_of": (
        chess.side_of,
        "string",
        {" White": "white", "b": "black", "blanc": "black", "noir": None, "": None},
    ),
    "shown_mover": (
        boards.shown_mover,
        "string",
        {"x b KQ": "white", "x w": "black", "x  w": None, "x": None},
    ),
    "band_from": (
        lambda value: chess.band_from(value, 100),
        "int",
        {-1: -100, 0: 0, 199: 100, -(2**31): -2147483700},
    ),
    "material_lead": (
        lambda value: boards.material_lead(text.split_tokens(value)),
        "string",
        {"": 0, "e2e4 d7d5 e4d5": 1, "e2e4 d7d5 e4d5 d8d5 b1c3 a7a6 ?? c3d5": 9},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_edge_cases(spark, name):
    function, value_type, expected = CASES[name]
    assert apply_column_function(spark, function, value_type, expected) == list(
        expected.values()
    )


def test_infers_move_from_before_and_after_boards(spark):
    castling_fen = "r3k2r/8/8/8/8/8/8/R3K2R"
    promotion_fen = "7k/P7/8/8/8/8/8/7K"
    cases = {
        (castling_fen, "r3k2r/8/8/8/R7/8/8/4K2R", "white", None): "a1a4",
        (castling_fen, "2kr3r/8/8/8/8/8/8/R3K2R", "black", None): "e8c8",
        (castling_fen, "4k2r/8/8/8/r7/8/8/4K2R", "white", "a8a4"): "a1a4",
        (castling_fen, "4k2r/8/8/8/7R/8/8/r3K3", "white", "a8a1"): "h1h4",
        (promotion_fen, "Q6k/8/8/8/8/8/8/7K", "white", None): "a7a8q",
        (castling_fen, "r3k2r/8/8/8/R6R/8/8/4K3", "white", None): None,
        (castling_fen, castling_fen, "white", None): None,
        (castling_fen, "junk", "white", None): None,
    }

    def infer_case_move(case):
        return boards.infer_move(
            boards.fen_to_squares(case[0]),
            boards.fen_to_squares(case[1]),
            case[2],
            case[3],
        )

    assert apply_column_function(
        spark, infer_case_move, "array<string>", cases
    ) == list(cases.values())
