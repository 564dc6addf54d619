"""Column expressions for Elo ratings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

# Rating difference at which a player's expected score is ten times the opponent's.
SCALE = 400.0
LOG_ODDS_PER_POINT = math.log(10) / SCALE

# Maximum rating change per game, and across all of a player's games in one month.
K_FACTOR = 20.0
MONTHLY_K_CAP = 700.0

# Initial rating for unrated players.
STARTING_RATING = 1500.0


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return the expected score, between 0 and 1, for the player with ``rating``."""
    return 1 / (1 + F.pow(10.0, (opponent_rating.cast("double") - rating) / SCALE))


def monthly_rating_change(num_games: Column, score_delta: Column) -> Column:
    """Return the monthly rating change, where ``score_delta`` is actual minus expected score."""
    return least(lit(K_FACTOR), MONTHLY_K_CAP / num_games) * score_delta
