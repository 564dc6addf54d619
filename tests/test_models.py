"""Tests that the models beat simple baselines on held-out data and have no target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.models.blitz import estimate_blitz_rating
from rookledger.models.forecast import forecast_rating
from rookledger.models.game_result import predict_game_result
from rookledger.plans import ratings
from rookledger.sources.database import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_sql,
    collect_sorted_rows,
)

PROBABILITY_COLUMN_BY_RESULT = {"1-0": "p_white", "1/2-1/2": "p_draw", "0-1": "p_black"}

VALID_GAMES_SQL = """
SELECT game_id, replace(result, '0.5', '1/2') AS result FROM games
WHERE white_id <> black_id AND result IN ('1-0', '0-1', '1/2-1/2', '0.5-0.5')
"""


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_predicts_valid_probabilities_for_every_held_out_game(spark, folders, data):
    data_dir = folders[data]
    result_df = ratings.predict_game_result(spark, data_dir)
    held_out_sql = VALID_GAMES_SQL + "AND game_date >= '2025-01-01'"
    assert_matches_sql(result_df.select("game_id", "result"), held_out_sql, data_dir)
    probabilities = (
        result_df.select(*PROBABILITY_COLUMN_BY_RESULT.values()).toPandas().to_numpy()
    )
    assert (probabilities > 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )


def test_game_predictions_beat_class_prior_baseline(spark, sample_dir):
    games = ratings.predict_game_result(spark, sample_dir).collect()
    train_pdf = run_duckdb_sql(
        VALID_GAMES_SQL + "AND game_date < '2025-01-01'", sample_dir
    ).to_pandas()
    class_priors = train_pdf.result.value_counts(normalize=True)
    log_loss = -np.mean(
        [np.log(game[PROBABILITY_COLUMN_BY_RESULT[game.result]]) for game in games]
    )
    assert log_loss <= 0.9 * -np.mean(
        [np.log(class_priors[game.result]) for game in games]
    )


def test_game_predictions_ignore_held_out_results(spark, sample_dir):
    games_df, rankings_df = read_tables(spark, sample_dir, "games", "rankings")
    cutoff_date = date(2025, 1, 1)
    is_held_out_win = (col("game_date") >= cutoff_date) & (col("result") == "1-0")
    altered_df = games_df.withColumn(
        "result", when(is_held_out_win, "0-1").otherwise(col("result"))
    )
    expected_df, actual_df = (
        predict_game_result(df, rankings_df, cutoff_date)
        for df in (games_df, altered_df)
    )
    assert_same_rows(
        collect_sorted_rows(expected_df.drop("result")),
        collect_sorted_rows(actual_df.drop("result")),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_forecast_covers_every_player_rated_in_cutoff_month(spark, folders, data):
    data_dir = folders[data]
    result_df = ratings.forecast_rating(spark, data_dir)
    expected_sql = """
        SELECT player_id,
            max(rating) FILTER (year = 2024 AND month = 12) AS last_rating,
            max(rating) FILTER (year = 2025 AND month = 6) AS actual_rating
        FROM rankings SEMI JOIN players USING (player_id)
        GROUP BY ALL HAVING last_rating IS NOT NULL
    """
    assert_matches_sql(result_df.drop("forecast"), expected_sql, data_dir)
    assert np.isfinite(result_df.toPandas().forecast).all()


def test_forecast_beats_last_rating_baseline(spark, sample_dir):
    labeled_pdf = ratings.forecast_rating(spark, sample_dir).dropna().toPandas()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((labeled_pdf[column] - labeled_pdf.actual_rating) ** 2))
        for column in ("forecast", "last_rating")
    )
    assert rmse <= 0.96 * baseline_rmse


def test_forecast_ignores_post_cutoff_rankings_and_current_ratings(spark, sample_dir):
    rankings_df, players_df = read_tables(spark, sample_dir, "rankings", "players")
    cutoff_date = date(2024, 12, 1)
    full_df = forecast_rating(rankings_df, players_df, cutoff_date)
    restricted_df = forecast_rating(
        rankings_df.where("year <= 2024"),
        players_df.select("player_id", "birth_year"),
        cutoff_date,
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "player_id", "forecast")
            for df in (full_df, restricted_df)
        ),
        tolerance=1e-6
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_blitz_estimate_covers_every_rated_player(spark, folders, data):
    data_dir = folders[data]
    result_df = ratings.estimate_blitz_rating(spark, data_dir)
    expected_sql = """
        SELECT player_id, if(elo_blitz IS NULL, 'missing', if(player_id % 5 = 0, 'test', 'train'))
            AS split, elo_blitz
        FROM players WHERE rating IS NOT NULL
    """
    assert_matches_sql(result_df.drop("estimate"), expected_sql, data_dir)
    assert np.isfinite(result_df.toPandas().estimate).all()


def test_blitz_estimate_beats_constant_offset_baseline(spark, sample_dir):
    players_df = read_table(spark, sample_dir, "players").select("player_id", "rating")
    pdf = (
        ratings.estimate_blitz_rating(spark, sample_dir)
        .join(players_df, "player_id")
        .toPandas()
    )
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    baseline = test_pdf.rating + (train_pdf.elo_blitz - train_pdf.rating).mean()
    mae = (test_pdf.estimate - test_pdf.elo_blitz).abs().mean()
    assert mae <= 0.85 * (baseline - test_pdf.elo_blitz).abs().mean()


def test_blitz_estimate_ignores_held_out_ratings(spark, sample_dir):
    players_df = read_table(spark, sample_dir, "players")
    altered_df = players_df.withColumn(
        "elo_blitz", expr("elo_blitz + if(player_id % 5 = 0, 300, 0)")
    )
    expected_df, actual_df = (
        estimate_blitz_rating(df, DEFAULT_AS_OF) for df in (players_df, altered_df)
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "player_id", "estimate")
            for df in (expected_df, actual_df)
        ),
        tolerance=1e-6
    )
