"""Tests for title norms, using tournaments in which player 0 plays against players 1 to 9."""

import math
from datetime import date

import pytest

from rookledger.operators.norms import compute_title_norms
from tests.support import create_dataframe, collect_sorted_rows


def compute_norms(
    spark,
    points=(7,),
    rating=2450,
    opponent=lambda n: {},
    game=lambda n: {},
    lists=(),
    **player_overrides,
):
    """Compute player 0's norms, with one tournament per ``points`` entry and extra rankings in ``lists``."""
    players = [
        {"player_id": 0, "name": "Ada", "country": "AAA", "rating": 2450}
        | player_overrides
    ]
    players += [
        {
            "player_id": n,
            "name": "",
            "title": "GM",
            "country": f"C{n}",
            "rating": rating,
        }
        | opponent(n)
        for n in range(1, 10)
    ]
    tournaments = [
        {"tournament_id": t, "start_date": date(2025, 1 + t, 1)}
        for t in range(len(points))
    ]
    games = [
        {
            "tournament_id": t,
            "white_id": 0,
            "black_id": n,
            "termination": "Classique",
            "result": "1-0" if n <= wins else "0-1",
            "game_date": date(2025, 1 + t, n),
        }
        | game(n)
        for t, wins in enumerate(points)
        for n in range(1, 10)
    ]
    rankings = [player | {"year": 2024, "month": 12} for player in players] + list(
        lists
    )
    tables = {
        "games": games,
        "players": players,
        "rankings": rankings,
        "tournaments": tournaments,
    }
    return compute_title_norms(
        *(create_dataframe(spark, *table) for table in tables.items())
    ).filter("player_id = 0")


def test_awards_norm_for_every_qualifying_title(spark):
    norms_df = compute_norms(spark)
    assert collect_sorted_rows(
        norms_df, "norm", "achieved_on", "games", "score", "opposition", "status"
    ) == [
        ("GM", date(2025, 1, 9), 9, 7.0, 2450.0, "needs_games"),
        ("IM", date(2025, 1, 9), 9, 7.0, 2450.0, "needs_games"),
    ]
    assert norms_df.head().performance == pytest.approx(2450 + 400 * math.log10(7 / 2))


@pytest.mark.parametrize(
    ("variation", "earned"),
    [
        pytest.param({"points": (9,)}, "GM IM", id="perfect score"),
        pytest.param({"points": (5,)}, "IM", id="lower performance"),
        pytest.param({"points": (4,), "gender": " f"}, "WGM WIM", id="women's titles"),
        pytest.param({"points": (3,), "rating": 2800}, "", id="under 35%"),
        pytest.param({"points": (9,), "rating": 2379}, "IM", id="weak opposition"),
        pytest.param(
            {"opponent": lambda n: {"rating": None} if n == 1 else {}},
            "GM IM",
            id="one unrated",
        ),
        pytest.param(
            {"opponent": lambda n: {"title": "IM"} if n > 2 else {}}, "IM", id="two GMs"
        ),
        pytest.param(
            {"opponent": lambda n: {"title": "CM"} if n > 4 else {}},
            "",
            id="few titled",
        ),
        pytest.param(
            {"opponent": lambda n: {"country": ["AAA", "BBB"][n % 2]}},
            "",
            id="one other country",
        ),
        pytest.param(
            {"game": lambda n: {"result": "+/-"} if n == 1 else {}}, "", id="forfeit"
        ),
        pytest.param({"game": lambda n: {"termination": "Blitz"}}, "", id="blitz"),
    ],
)
def test_enforces_norm_requirements(spark, variation, earned):
    assert (
        sorted(row.norm for row in compute_norms(spark, **variation).collect())
        == earned.split()
    )


def test_norms_accumulate_toward_title(spark):
    norms_df = compute_norms(spark, points=(7, 2, 7, 8))
    assert collect_sorted_rows(
        norms_df, "norm", "norms_so_far", "games_so_far", "status"
    ) == [
        ("GM", 1, 9, "needs_games"),
        ("GM", 2, 18, "needs_games"),
        ("GM", 3, 27, "needs_rating"),
        ("IM", 1, 9, "needs_games"),
        ("IM", 2, 18, "needs_games"),
        ("IM", 3, 27, "earned"),
    ]


@pytest.mark.parametrize(
    ("month", "peak", "status"), [(3, 2510, "earned"), (4, 2450, "needs_rating")]
)
def test_peak_rating_is_computed_as_of_norm_date(spark, month, peak, status):
    later_ranking = {"player_id": 0, "year": 2025, "month": month, "rating": 2510}
    norms_df = compute_norms(spark, points=(7, 7, 7), lists=[later_ranking]).filter(
        "norm = 'GM'"
    )
    assert collect_sorted_rows(norms_df, "achieved_on", "peak_rating", "status") == [
        (date(2025, 1, 9), 2450, "needs_games"),
        (date(2025, 2, 9), 2450, "needs_games"),
        (date(2025, 3, 9), peak, status),
    ]


def test_existing_title_is_marked_as_held(spark):
    statuses = collect_sorted_rows(compute_norms(spark, title="im"), "norm", "status")
    assert statuses == [("GM", "needs_games"), ("IM", "held")]
