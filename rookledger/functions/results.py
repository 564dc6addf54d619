"""Column expressions for a game's ``result``. Values are matched exactly, without trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The three valid results, from White's perspective, plus the alternative draw notation.
WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
DECIMAL_DRAW = "0.5-0.5"
LEGAL_RESULTS = (WHITE_WIN, BLACK_WIN, DRAW)


def normalize_result() -> Column:
    """Normalize draws to the canonical notation, leaving other values unchanged."""
    result = col("result")
    return when(result == DECIMAL_DRAW, DRAW).otherwise(result)


def is_draw() -> Column:
    """Check whether the result is a draw in either notation. Return null for a null result."""
    return col("result").isin(DRAW, DECIMAL_DRAW)


def white_score() -> Column:
    """Return White's score: 1 for a win, 0.5 for a draw, 0 for a loss, otherwise null."""
    result = col("result")
    return (
        when(result == WHITE_WIN, 1.0)
        .when(result == BLACK_WIN, 0.0)
        .when(is_draw(), 0.5)
    )


def is_ratable() -> Column:
    """Check whether two distinct players completed the game, making it eligible for rating."""
    return (col("white_id") != col("black_id")) & white_score().isNotNull()


def outcome_letter(score: Column) -> Column:
    """Map a player's score to W, D or L. Return null for a null score."""
    return when(score == 1, "W").when(score == 0, "L").when(score == 0.5, "D")
