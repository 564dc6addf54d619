"""Summary reports with one row per player, country or tournament.

Each source is aggregated to the report's grain before it is joined, so no join has a hot key.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
)

from rookledger.functions.periods import age
from rookledger.functions.results import is_draw
from rookledger.operators.games import (
    unpivot_sides,
    recent_form,
    count_results_by_player,
)
from rookledger.operators.keyed import flag_matches, skew_join
from rookledger.operators.players import (
    JUNIOR_AGE_LIMIT,
    WOMAN,
    country_leaders,
    has_country,
    with_percentile,
)
from rookledger.operators.ranking import rank_by_rating, top_per_group
from rookledger.operators.standings import (
    ENTRY_KEY,
    compute_pair_totals,
    compute_tournament_scores,
)


def player_profile(
    players: DataFrame, games: DataFrame, rankings: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return each player's ranks, percentile, record, form, peak rating and tournament count."""
    profiles = rank_by_rating(
        players.select("player_id", "name", "country", "rating"), "world_rank"
    )
    profiles = with_percentile(
        rank_by_rating(profiles, "country_rank", within=["country"]), players
    )
    peak_ratings = rankings.groupBy("player_id").agg(
        F.max("rating").alias("peak_rating")
    )
    tournament_counts = registrations.groupBy("player_id").agg(
        count_distinct("tournament_id").alias("tournaments_entered")
    )
    for stats in (
        count_results_by_player(games),
        recent_form(games),
        peak_ratings,
        tournament_counts,
    ):
        profiles = profiles.join(stats, "player_id", "left")
    return profiles.fillna(0, ["wins", "draws", "losses", "tournaments_entered"])


def country_report(
    players: DataFrame, tournaments: DataFrame, as_of: date
) -> DataFrame:
    """Return each country's player counts, mean rating and age, top player and events hosted."""
    players_with_country = players.filter(has_country())
    totals = players_with_country.groupBy("country").agg(
        count("*").alias("nb"),
        count_if(col("gender") == WOMAN).alias("women"),
        count_if(age(as_of) < JUNIOR_AGE_LIMIT).alias("juniors"),
        count_if(col("title") != "").alias("titled"),
        avg("rating").alias("elo_moyen"),
        avg(age(as_of)).alias("age_moyen"),
    )
    leaders = country_leaders(players_with_country).selectExpr(
        "country", "player_id AS leader_id", "rating AS leader_rating"
    )
    host_country = col("category").alias("country")
    hosted_counts = tournaments.groupBy(host_country).agg(count("*").alias("hosted"))
    return (
        totals.join(leaders, "country")
        .join(hosted_counts, "country", "left")
        .fillna(0, ["hosted"])
    )


def tournament_report(
    tournaments: DataFrame,
    registrations: DataFrame,
    games: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Summarize each tournament's entrants, unpaid fees, no-shows, mean rating, games and winner."""
    entrants = (
        registrations.dropna(subset=ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(bool_or(col("fee_paid").eqNullSafe(True)).alias("paid"))
    )
    entrants = flag_matches(entrants, unpivot_sides(games).select(*ENTRY_KEY), "played")
    with_ratings = skew_join(
        entrants, players.select("player_id", "rating"), ["player_id"], "left"
    )
    entrant_stats = with_ratings.groupBy("tournament_id").agg(
        count("*").alias("entrants"),
        count_if(~col("paid")).alias("unpaid"),
        count_if(~col("played")).alias("absent"),
        avg("rating").alias("elo_moyen"),
    )
    game_stats = games.groupBy("tournament_id").agg(
        count("*").alias("nb_games"), count_if(is_draw()).alias("draws")
    )
    standings_order = [desc("pts"), desc("sb_score"), asc("player_id")]
    scores = compute_tournament_scores(compute_pair_totals(games), players)
    winners = top_per_group(scores, ["tournament_id"], standings_order, 1)
    winners = winners.selectExpr(
        "tournament_id", "player_id AS winner_id", "pts AS winner_pts"
    )

    report = tournaments.select("tournament_id", "name")
    for stats in (entrant_stats, game_stats, winners):
        report = report.join(stats, "tournament_id", "left")
    return report.fillna(0, ["entrants", "unpaid", "absent", "nb_games", "draws"])
