"""Column expressions for FEN positions: piece placement from a8 to h1 (white in uppercase), then the side to move."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    char,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_count,
    replace,
    sequence,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from plyflow.functions.text import null_if_empty

START_BOARD = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR"
# Standard piece values, in pawns.
PIECE_VALUES = {"p": 1, "n": 3, "b": 3, "r": 5, "q": 9}

_MOVE_PATTERN = r"\A([a-h][1-8]){2}"


def fen_to_board(fen: Column) -> Column:
    """Return the piece placement field of a FEN string, or null if it is empty."""
    return null_if_empty(substring_index(fen, " ", 1))


def shown_mover(fen: Column) -> Column:
    """Return the colour that just moved, inferred from the FEN side-to-move field."""
    side_to_move = split_part(fen, lit(" "), lit(2))
    return when(side_to_move == "b", "white").when(side_to_move == "w", "black")


def fen_to_squares(fen: Column) -> Column:
    """Expand a FEN board to one character per square, using a dot for empty squares."""
    squares = translate(substring_index(fen, " ", 1), "/", "")
    for n in range(1, 9):
        squares = replace(squares, lit(str(n)), lit("." * n))
    return squares


def _square_number(move: Column, pos: int) -> Column:
    """Return the 1-based board index of the square starting at character ``pos`` of a move."""
    file = F.ascii(substring(move, pos, 1))
    rank = F.ascii(substring(move, pos + 1, 1))
    return 8 * (ord("8") - rank) + file - ord("a") + 1


def _square_name(index: Column) -> Column:
    return concat(
        char(ord("a") + (index - 1) % 8), char(ord("8") - floor((index - 1) / 8))
    )


def _piece_at(squares: Column, index: Column) -> Column:
    return substring(squares, index, lit(1))


def infer_move(before: Column, after: Column, color: Column, reply: Column) -> Column:
    """Infer the move made by ``color`` between two expanded boards, or return null if no single move fits.

    If not null, ``reply`` is the opponent's next move, which is already applied to ``after``.
    """
    own_pieces = when(color == "white", "KQRBNP").when(color == "black", "kqrbnp")
    reply_target = when(reply.rlike(_MOVE_PATTERN), _square_number(reply, 3))

    def diff_squares(board: Column, other: Column) -> Column:
        def is_changed(n: Column) -> Column:
            return (
                own_pieces.contains(_piece_at(board, n))
                & (_piece_at(board, n) != _piece_at(other, n))
                & ~n.eqNullSafe(reply_target)
            )

        return F.filter(sequence(lit(1), lit(64)), is_changed)

    def format_move(changes: Column) -> Column:
        def find_king(squares: Column, indices: Column) -> Column:
            return get(
                F.filter(indices, lambda n: lower(_piece_at(squares, n)) == "k"), 0
            )

        vacated = changes["left"]
        occupied = changes["reached"]
        # If the reply captured the moved piece, it is off the board and its destination must be the reply's target.
        origin = get(vacated, 0)
        target = coalesce(get(occupied, 0), reply_target)
        promotion = nullif(
            _piece_at(after, get(occupied, 0)), _piece_at(before, origin)
        )
        regular_move = concat(
            _square_name(origin),
            _square_name(target),
            coalesce(lower(promotion), lit("")),
        )
        castling = concat(
            _square_name(find_king(before, vacated)),
            _square_name(find_king(after, occupied)),
        )
        is_castling = (array_size(vacated) == 2) & castling.isin(
            "e1g1", "e1c1", "e8g8", "e8c8"
        )
        return when(array_size(vacated) == 1, regular_move).when(is_castling, castling)

    changes = struct(
        diff_squares(before, after).alias("left"),
        diff_squares(after, before).alias("reached"),
    )
    return when(
        (length(before) == 64) & (length(after) == 64),
        transform(array(changes), format_move)[0],
    )


def material_lead(moves: Column) -> Column:
    """Estimate white's material advantage, in pawns, by replaying an array of moves such as ``e2e4``.

    The result is approximate: malformed moves are skipped, and castling rook moves, promotions and en passant
    captures are not tracked.
    """

    def apply_move(squares: Column, move: Column) -> Column:
        origin = _square_number(move, 1)
        target = _square_number(move, 3)
        updated = overlay(
            overlay(squares, lit("."), origin), _piece_at(squares, origin), target
        )
        return when(move.rlike(_MOVE_PATTERN), updated).otherwise(squares)

    def score_material(squares: Column) -> Column:
        balances = [
            value
            * (
                regexp_count(squares, lit(piece.upper()))
                - regexp_count(squares, lit(piece))
            )
            for piece, value in PIECE_VALUES.items()
        ]
        return sum(balances[1:], balances[0])

    return aggregate(
        moves, fen_to_squares(lit(START_BOARD)), apply_move, score_material
    )
