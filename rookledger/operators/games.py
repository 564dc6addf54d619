"""Per-player and head-to-head game statistics.

Lookups of a single player or pair filter on the stored id columns first, so that Parquet can skip
row groups. A view does not know its filter in advance. With ``scan_per_colour`` it scans the games
once per colour, which lets Spark push a later player filter down into both scans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from rookledger.functions.results import (
    is_draw,
    outcome_letter,
    normalize_result,
    white_score,
)
from rookledger.operators.ranking import top_per_group

FORM_LENGTH = 5


def by_colour(for_white: Column | str, for_black: Column | str) -> Column:
    """Select the value that matches the colour of an ``unpivot_sides`` row."""
    white, black = (col(v) if isinstance(v, str) else v for v in (for_white, for_black))
    return when(col("is_white"), white).otherwise(black)


def filter_player_games(games: DataFrame, player_id: int) -> DataFrame:
    """Return the games that the player played as either colour."""
    return games.filter((col("white_id") == player_id) | (col("black_id") == player_id))


def filter_head_to_head_games(
    games: DataFrame, player_id: int, opponent_id: int
) -> DataFrame:
    """Return the games between two players, regardless of colour."""
    white = col("white_id")
    black = col("black_id")
    return games.filter(
        (white == player_id) & (black == opponent_id)
        | (white == opponent_id) & (black == player_id)
    )


def unpivot_sides(games: DataFrame, scan_per_colour: bool = False) -> DataFrame:
    """Unpivot games to one row per side, adding ``is_white``, ``player_id`` and ``opponent_id``.

    This gives a single grouping and join key for a player of either colour, by default in one scan.
    """
    if scan_per_colour:
        white, black = (
            games.withColumn("is_white", lit(is_white)) for is_white in (True, False)
        )
        sides = white.union(black)
    else:
        sides = games.withColumn("is_white", explode(lit([True, False])))
    return sides.withColumns(
        {
            "player_id": by_colour("white_id", "black_id"),
            "opponent_id": by_colour("black_id", "white_id"),
        }
    )


def score_sides(games: DataFrame, scan_per_colour: bool = False) -> DataFrame:
    """Return both sides of each game with their ``score``, null unless a win, draw or loss."""
    sides = unpivot_sides(games.withColumn("score", white_score()), scan_per_colour)
    return sides.withColumn("score", by_colour("score", 1 - col("score")))


def game_sides(games: DataFrame) -> DataFrame:
    """Return one row per game and colour, with an outcome of W, D, L or null."""
    return score_sides(games).select(
        "game_id",
        by_colour(lit("white"), lit("black")).alias("colour"),
        "tournament_id",
        "player_id",
        "opponent_id",
        outcome_letter(col("score")).alias("outcome"),
    )


def active_player_ids(games: DataFrame) -> DataFrame:
    """Return the distinct player ids on either side of any game, including null."""
    return unpivot_sides(games).select("player_id").distinct()


def result_distribution(games: DataFrame) -> DataFrame:
    """Count games per result, treating both draw notations as the same result."""
    return games.groupBy(normalize_result().alias("result")).agg(count("*").alias("nb"))


def count_results_by_player(
    games: DataFrame, scan_per_colour: bool = False
) -> DataFrame:
    """Count wins, draws and losses for each player id with a game. Other results are ignored."""
    score = col("score")
    return (
        score_sides(games, scan_per_colour)
        .groupBy("player_id")
        .agg(
            count_if(score == 1).alias("wins"),
            count_if(score == 0.5).alias("draws"),
            count_if(score == 0).alias("losses"),
        )
    )


def player_score(
    games: DataFrame,
    players: DataFrame,
    player_id: int | None = None,
    scan_per_colour: bool = False,
) -> DataFrame:
    """Return wins, draws and losses for one or all known players; zeros if they have no games."""
    if player_id is not None:
        games = filter_player_games(games, player_id)
        players = players.filter(col("player_id") == player_id)
    result_counts = count_results_by_player(games, scan_per_colour)
    scores = players.select("player_id", "name").join(
        result_counts, "player_id", "left"
    )
    return scores.fillna(0, ["wins", "draws", "losses"])


def head_to_head(
    games: DataFrame, pair: tuple[int, int] | None = None, scan_per_colour: bool = False
) -> DataFrame:
    """Return the record of every pair of opponents, or of one ``pair``; ``p1`` is the lower id.

    ``draws`` is null if the pair has no known result. A game with the same id on both sides never
    counts as a win.
    """
    white = col("white_id")
    black = col("black_id")
    if pair is not None:
        games = filter_head_to_head_games(games, *pair)
    if scan_per_colour:
        white_as_p1 = games.filter(white <= black).withColumns(
            {"p1": white, "p2": black}
        )
        matchups = white_as_p1.union(
            games.filter(white > black).withColumns({"p1": black, "p2": white})
        )
    else:
        pair_columns = {"p1": least(white, black), "p2": greatest(white, black)}
        matchups = games.filter(white.isNotNull() & black.isNotNull()).withColumns(
            pair_columns
        )
    p1_score = when(white < black, white_score()).when(white > black, 1 - white_score())
    return matchups.groupBy("p1", "p2").agg(
        count_if(p1_score == 1).alias("win_p1"),
        F.sum(is_draw().cast("long")).alias("draws"),
        count_if(p1_score == 0).alias("win_p2"),
    )


def get_result_codes(games: DataFrame, scan_per_colour: bool = False) -> DataFrame:
    """Return each side's result code for the form string. Any non-decisive result maps to D."""
    result_code = coalesce(outcome_letter(col("score")), lit("D")).alias("letter")
    return score_sides(games, scan_per_colour).select(
        "player_id", "game_id", "is_white", result_code
    )


def collect_recent_results(
    result_codes: DataFrame, length: int = FORM_LENGTH
) -> DataFrame:
    """Collect each player's latest results into the ``recent`` array and a string.

    Results are ordered by descending ``game_id``, so the most recently entered game comes first.
    """
    latest = top_per_group(
        result_codes, ["player_id"], [desc("game_id"), desc("is_white")], length
    )
    recent = sort_array(
        collect_list(struct("game_id", "is_white", "letter")), asc=False
    )
    return (
        latest.groupBy("player_id")
        .agg(recent.alias("recent"))
        .withColumn("last5_results", array_join("recent.letter", ""))
    )


def recent_form(
    games: DataFrame, length: int = FORM_LENGTH, scan_per_colour: bool = False
) -> DataFrame:
    """Return each player's most recently entered results as a string like WWDLW, newest first."""
    result_codes = get_result_codes(games, scan_per_colour)
    return collect_recent_results(result_codes, length).select(
        "player_id", "last5_results"
    )


def get_player_form(
    games: DataFrame, players: DataFrame, player_id: int, length: int = FORM_LENGTH
) -> DataFrame:
    """Return a player's ``name`` and ``last5_results``, if the player exists and has games."""
    player = players.filter(col("player_id") == player_id)
    form = recent_form(filter_player_games(games, player_id), length)
    return player.join(form, "player_id").select("name", "last5_results")
