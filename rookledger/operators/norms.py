"""Title norms: tournament results strong enough to count toward a master title.

A result is a norm for a title when, over the player's classical games in one tournament,

* there are at least nine games, of which the player scored at least 35%;
* the opponents' mean rating and the player's performance meet the title's thresholds, after the
  lowest opponent rating has been raised to the title's floor;
* at least half of the games are against titled players, and a third against holders of that title
  or a higher one;
* the opponents come from at least two countries other than the player's.

The title is earned once norms cover 27 games and the player's list rating has reached the title's
rating threshold.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log10,
    map_from_arrays,
    nullif,
    struct,
    trim,
    try_divide,
    try_element_at,
    upper,
    when,
    year,
)

from rookledger.functions.elo import SCALE
from rookledger.functions.periods import month_sort_key
from rookledger.functions.results import is_ratable
from rookledger.operators.games import score_sides
from rookledger.operators.history import get_monthly_ratings
from rookledger.operators.keyed import skew_join
from rookledger.operators.list_ratings import with_list_rating
from rookledger.operators.players import WOMAN
from rookledger.operators.standings import ENTRY_KEY
from rookledger.sources.scratch import materialize


class TitleRequirements(NamedTuple):
    """Eligibility and rating thresholds that a result must meet to be a norm for a title."""

    norm: str
    women_only: bool
    min_performance: int
    min_opposition: int
    opponent_floor: int


# Rating threshold for each master title. Candidate masters do not count as titled.
TITLE_RATINGS = {
    "GM": 2500,
    "IM": 2400,
    "FM": 2300,
    "WGM": 2300,
    "WIM": 2200,
    "WFM": 2100,
}

# Titles that require norms, with thresholds from the international title regulations.
NORM_TITLES = (
    TitleRequirements("GM", False, 2600, 2380, 2200),
    TitleRequirements("IM", False, 2450, 2230, 2050),
    TitleRequirements("WGM", True, 2400, 2180, 2000),
    TitleRequirements("WIM", True, 2250, 2030, 1850),
)

CLASSICAL = "Classique"
MIN_GAMES = 9
MIN_SCORE_SHARE = 0.35
GAMES_FOR_TITLE = 27
UNRATED_OPPONENT_RATING = 1400
MAX_PERFORMANCE_LEAD = 800


def compute_title_norms(
    games: DataFrame, players: DataFrame, rankings: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return one row per norm, with the player's progress toward the title as of ``achieved_on``.

    ``norms_so_far`` and ``games_so_far`` are running totals for the title, and ``peak_rating`` is
    the highest list rating up to that month. ``status`` is 'held' if the player now has the title
    or a higher one, 'earned' if they met its requirements on that day, 'needs_rating' if only the
    rating requirement was unmet, and otherwise 'needs_games'.
    """
    sides = score_sides(games.filter(is_ratable() & (col("termination") == CLASSICAL)))
    participants = materialize(_get_participants(sides, players, rankings, tournaments))
    norms = materialize(_match_norms(_get_eligible_results(sides, participants)))
    progress_key = ["player_id", "norm", "achieved_on"]
    career_window = Window.partitionBy("player_id", "norm").orderBy("achieved_on")
    progress = norms.groupBy(*progress_key).agg(
        F.sum(count("*")).over(career_window).alias("norms_so_far"),
        F.sum(F.sum("games")).over(career_window).alias("games_so_far"),
    )
    month = month_sort_key(year("achieved_on"), F.month("achieved_on"))
    rating_to_date = when(
        month_sort_key(col("year"), col("month")) <= month, col("rating")
    )
    with_ratings = skew_join(
        progress, get_monthly_ratings(rankings), ["player_id"], "left"
    )
    progress = with_ratings.groupBy(*progress.columns).agg(
        F.max(rating_to_date).alias("peak_rating")
    )
    status = (
        when(_holds_title(col("norm")), "held")
        .when(col("games_so_far") < GAMES_FOR_TITLE, "needs_games")
        .when(col("peak_rating") >= _get_title_rating(col("norm")), "earned")
        .otherwise("needs_rating")
    )
    return skew_join(norms, progress, progress_key).select(
        "player_id",
        "name",
        "norm",
        "tournament_id",
        "achieved_on",
        "games",
        "score",
        "opposition",
        "performance",
        "norms_so_far",
        "games_so_far",
        "peak_rating",
        status.alias("status"),
    )


def _get_participants(
    sides: DataFrame, players: DataFrame, rankings: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Return the participants of each known tournament with their score and starting rating."""
    totals = sides.groupBy(*ENTRY_KEY).agg(
        count("*").alias("games"),
        F.sum("score").alias("score"),
        F.min("game_date").alias("first_day"),
        F.max("game_date").alias("last_day"),
    )
    start_dates = tournaments.select("tournament_id", "start_date")
    with_dates = skew_join(totals, start_dates, ["tournament_id"]).select(
        *ENTRY_KEY,
        "games",
        "score",
        coalesce("start_date", "first_day").alias("rated_on"),
        coalesce("last_day", "start_date").alias("achieved_on"),
    )
    rated = with_list_rating(
        materialize(with_dates), rankings, "player_id", "rated_on", "rating"
    )
    code_cols = [
        _normalize_code(name).alias(name) for name in ("title", "country", "gender")
    ]
    return rated.join(
        players.select("player_id", "name", *code_cols), "player_id", "left"
    )


def _get_eligible_results(sides: DataFrame, participants: DataFrame) -> DataFrame:
    """Return the results of known players that meet the requirements common to all titles."""
    games = col("games")
    candidates = participants.dropna(subset=["name", "achieved_on"]).filter(
        (games >= MIN_GAMES) & (col("score") / games >= MIN_SCORE_SHARE)
    )
    opponents = participants.selectExpr(
        "tournament_id", "player_id AS opponent_id", "rating", "title", "country"
    )
    candidate_sides = skew_join(
        sides, candidates.selectExpr(*ENTRY_KEY, "country AS home"), ENTRY_KEY
    )
    with_opponents = skew_join(
        candidate_sides, opponents, ["opponent_id", "tournament_id"]
    )

    rating = coalesce("rating", lit(UNRATED_OPPONENT_RATING))
    foreign_country = nullif("country", "home")
    opponent_stats = with_opponents.groupBy(*ENTRY_KEY).agg(
        F.sum(rating).alias("rating_sum"),
        F.min(rating).alias("weakest"),
        (F.min(foreign_country) != F.max(foreign_country)).alias("international"),
        count_if(col("title").isin(*TITLE_RATINGS)).alias("titled"),
        *[
            count_if(_holds_title(lit(norm))).alias(f"met_{norm}")
            for norm, *_ in NORM_TITLES
        ],
    )
    return candidates.join(opponent_stats, ENTRY_KEY).filter(
        "international AND titled * 2 >= games"
    )


def _match_norms(results: DataFrame) -> DataFrame:
    """Return one row per result and title whose norm requirements it meets."""
    requirements = [
        struct(
            *[lit(value).alias(name) for name, value in title._asdict().items()],
            col(f"met_{title.norm}").alias("holders_met"),
        )
        for title in NORM_TITLES
    ]
    games, score = col("games"), col("score")
    floor_adjustment = greatest(col("opponent_floor") - col("weakest"), lit(0))
    avg_opponent_rating = (col("rating_sum") + floor_adjustment) / games
    # A perfect score makes `try_divide` return null, which `least` skips, leaving the cap.
    rating_diff = least(
        SCALE * log10(try_divide(score, games - score)), lit(MAX_PERFORMANCE_LEAD)
    )
    candidates = results.select("*", inline(array(*requirements))).withColumns(
        {
            "opposition": avg_opponent_rating,
            "performance": avg_opponent_rating + rating_diff,
        }
    )
    return candidates.filter(
        (~col("women_only") | (col("gender") == WOMAN))
        & (col("opposition") >= col("min_opposition"))
        & (col("performance") >= col("min_performance"))
        & (col("holders_met") * 3 >= games)
    )


def _normalize_code(col_name: str) -> Column:
    return nullif(upper(trim(col_name)), lit(""))


def _get_title_rating(title: Column) -> Column:
    ratings = map_from_arrays(
        lit(list(TITLE_RATINGS)), lit(list(TITLE_RATINGS.values()))
    )
    return try_element_at(ratings, title)


def _holds_title(norm: Column) -> Column:
    """Return whether the row's ``title`` is the norm's title or a higher norm-based title."""
    title = col("title")
    is_norm_title = title.isin([requirements.norm for requirements in NORM_TITLES])
    return is_norm_title & (_get_title_rating(title) >= _get_title_rating(norm))
