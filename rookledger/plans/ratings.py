"""Jobs that compute ratings from game results and generate predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.models import blitz, forecast, game_result
from rookledger.operators import list_ratings
from rookledger.ratings import monthly, per_game, pools, strength
from rookledger.sources.database import Database, publish_table, read_table, read_tables
from rookledger.sources.scratch import cleaning_up


def ratings_at_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with both players' point-in-time published ratings and an upset flag."""
    return list_ratings.ratings_at_game_time(
        *read_tables(spark, data_dir, "games", "rankings")
    )


def elo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's monthly Elo change from their games and the published ratings."""
    return list_ratings.elo_changes(*read_tables(spark, data_dir, "games", "rankings"))


def elo_monthly_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay games to derive each monthly list from the previous one; write ``computed_lists``."""
    with cleaning_up():
        rating_lists = monthly.replay_months(
            *read_tables(spark, data_dir, "games", "rankings")
        )
        return publish_table(rating_lists, output_dir, "computed_lists")


def elo_after_each_game(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update both ratings per submitted game; write ``game_ratings`` and ``final_ratings``."""
    submissions, registrations, players = read_tables(
        spark, data_dir, "game_submissions", "registrations", "players"
    )
    db = Database.for_output(spark, output_dir)
    with cleaning_up():
        replayed = per_game.replay_games(submissions, registrations, players)
        game_ratings = db.replace("game_ratings", replayed)
    db.replace("final_ratings", per_game.final_ratings(game_ratings, players))
    db.commit()
    return game_ratings


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the game graph. Ratings are only comparable within one."""
    return pools.rating_pools(read_table(spark, data_dir, "games"))


def strength_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate all players' strengths, adjusting for opponent strength."""
    return strength.strength_from_results(
        *read_tables(spark, data_dir, "games", "players")
    )


def predict_game_result(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict result probabilities for games from ``first_day`` on, training on earlier games."""
    tables = read_tables(spark, data_dir, "games", "rankings")
    return game_result.predict_game_result(*tables, first_day)


def forecast_rating(
    spark: SparkSession,
    data_dir: str,
    last_list: date = date(2024, 12, 1),
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast ratings ``months_ahead`` months after ``last_list`` from player history and age."""
    tables = read_tables(spark, data_dir, "rankings", "players")
    return forecast.forecast_rating(*tables, last_list, months_ahead)


def estimate_blitz_rating(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each rated player's blitz rating from their other ratings and age."""
    return blitz.estimate_blitz_rating(read_table(spark, data_dir, "players"), as_of)
