"""Jobs that compute win/draw/loss records, recent form and tournament standings from games.

Given a ``tournament_id``, ``player_id`` or ``pair``, a job returns results for that key only, and
reads only the row groups that may contain its games.
"""

from pyspark.sql import DataFrame, SparkSession

from rookledger.operators import games, standings
from rookledger.sources.database import read_table, read_tables


def game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per game, one from White's perspective and one from Black's."""
    return games.game_sides(read_table(spark, data_dir, "games"))


def active_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of players with at least one game."""
    return games.active_player_ids(read_table(spark, data_dir, "games"))


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by result."""
    return games.result_distribution(read_table(spark, data_dir, "games"))


def player_score(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Count wins, draws and losses for one or all players."""
    return games.player_score(
        *read_tables(spark, data_dir, "games", "players"), player_id
    )


def head_to_head(
    spark: SparkSession, data_dir: str, pair: tuple[int, int] | None = None
) -> DataFrame:
    """Return head-to-head records for all pairs of opponents, or for one pair in either order."""
    return games.head_to_head(read_table(spark, data_dir, "games"), pair)


def recent_form(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Return each player's last five results as a string such as WWDLW, newest first.

    If ``player_id`` is given, the result has the player's name instead of the id.
    """
    if player_id is None:
        return games.recent_form(read_table(spark, data_dir, "games"))
    return games.get_player_form(
        *read_tables(spark, data_dir, "games", "players"), player_id
    )


def tournament_points(
    spark: SparkSession, data_dir: str, tournament_id: int | None = None
) -> DataFrame:
    """Return each player's points in each tournament."""
    return standings.tournament_points(
        *_read_games_and_players(spark, data_dir, tournament_id)
    )


def tournament_performance(
    spark: SparkSession, data_dir: str, tournament_id: int | None = None
) -> DataFrame:
    """Return each player's points per game in each tournament."""
    return standings.tournament_performance(
        *_read_games_and_players(spark, data_dir, tournament_id)
    )


def top_tournament_performers(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    tournament_id: int | None = None,
) -> DataFrame:
    """Return the players with the most points per game in each tournament."""
    tables = _read_games_and_players(spark, data_dir, tournament_id)
    return standings.top_tournament_performers(*tables, limit)


def sonneborn_berger(
    spark: SparkSession, data_dir: str, tournament_id: int | None = None
) -> DataFrame:
    """Compute each player's tie-break per tournament, which rewards results against high scorers."""
    return standings.sonneborn_berger(
        *_read_games_and_players(spark, data_dir, tournament_id)
    )


def tournament_standings(
    spark: SparkSession, data_dir: str, tournament_id: int | None = None
) -> DataFrame:
    """Rank players per tournament by points, then tie-break. Sort if ``tournament_id`` is given."""
    ranked = standings.tournament_standings(
        *_read_games_and_players(spark, data_dir, tournament_id)
    )
    return (
        ranked if tournament_id is None else ranked.orderBy("classement", "player_id")
    )


def _read_games_and_players(
    spark: SparkSession, data_dir: str, tournament_id: int | None
) -> tuple[DataFrame, DataFrame]:
    return standings.filter_to_tournament(
        *read_tables(spark, data_dir, "games", "players"), tournament_id
    )
