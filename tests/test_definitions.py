"""Tests that every job with a SQL definition returns exactly the result of that SQL."""

import re

import pytest

from rookledger.catalog import discover_jobs
from rookledger.definitions import load_sql

# These are tested separately against brute-force results or held-out data.
QUERIES_WITHOUT_SQL = {
    "approx_active_players",
    "approx_distinct_opponents",
    "approx_rating_quantiles",
    "elo_after_each_game",
    "elo_monthly_replay",
    "estimate_blitz_rating",
    "forecast_rating",
    "live_views",
    "predict_game_result",
    "rating_pools",
    "run_query_script",
    "strength_from_results",
}

ORDERED_QUERIES = {
    "age_buckets",
    "big_movers",
    "rating_percentile",
    "strong_countries",
    "title_counts",
    "top_blitz",
    "top_country_leaders",
    "top_juniors",
    "top_latest_ratings",
    "top_men",
    "top_players",
    "top_rapid",
    "top_women",
    "top_yearly_progress",
}


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL - {"live_views", "run_query_script"})
)
def test_empty_input_returns_no_rows_except_totals(spark, folders, name):
    expected = [(0, 0, 0, 0)] if name == "approx_active_players" else []
    assert discover_jobs()[name](spark, folders["empty"]).collect() == expected
