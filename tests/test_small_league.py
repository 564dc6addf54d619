"""Tests for jobs against hand-computed results for a small league."""

import pytest

from rookledger.catalog import discover_jobs
from rookledger.operators.players import get_speed_leaderboard
from rookledger.sources.database import read_table
from tests.support import make_rows, collect_sorted_rows, write_tables

PLAYERS = make_rows(
    "player_id name country rating elo_blitz birth_year gender",
    (1, "P1", "FRA", 2500, 2300, 1990, "F"),
    (2, "P2", "FRA", 2400, None, 2006, "M"),
    (3, "P3", "NOR", 2400, 2450, 2005, "M"),
    (4, "P4", "", 2300, None, None, "F"),
    (5, "P5", None, None, None, 1979, "M"),
)
GAME_COLUMNS = "game_id tournament_id white_id black_id result"
GAMES = make_rows(
    GAME_COLUMNS,
    (1, 1, 1, 2, "1-0"),
    (2, 1, 3, 4, "1-0"),
    (3, 1, 1, 3, "0.5-0.5"),
    (4, 1, 2, 4, "1-0"),
    (5, 2, 2, 1, "1-0"),
    (6, 2, 1, 2, "1/2-1/2"),
    (7, 2, 2, 1, "0-1"),
    (8, 2, 1, 2, "1/2-1/2"),
)
RANKINGS = make_rows(
    "player_id year month rating",
    (1, 2024, 12, 2440),
    (1, 2025, 1, 2460),
    (1, 2025, 2, 2490),
    (1, 2025, 4, 2470),
    (2, 2024, 12, 2450),
)


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    folder = tmp_path_factory.mktemp("league")
    return write_tables(folder, players=PLAYERS, games=GAMES, rankings=RANKINGS)


@pytest.mark.parametrize(
    ("name", "options", "rows"),
    [
        (
            "tournament_standings",
            {},
            [
                (1, 1, 1.5, 1.75, 1),
                (1, 2, 1, 0, 3),
                (1, 3, 1.5, 0.75, 2),
                (1, 4, 0, 0, 4),
                (2, 1, 2, 4, 1),
                (2, 2, 2, 4, 1),
            ],
        ),
        (
            "player_score",
            {},
            [(1, 2, 3, 1), (2, 2, 2, 2), (3, 1, 1, 0), (4, 0, 0, 2), (5, 0, 0, 0)],
        ),
        (
            "head_to_head",
            {},
            [(1, 2, 2, 2, 1), (1, 3, 0, 1, 0), (2, 4, 1, 0, 0), (3, 4, 1, 0, 0)],
        ),
        ("recent_form", {}, [(1, "DWDLD"), (2, "DLDWW"), (3, "DW"), (4, "LL")]),
        (
            "rating_percentile",
            {},
            [
                (1, 2500, 1),
                (2, 2400, 0.5),
                (3, 2400, 0.5),
                (4, 2300, 0.25),
                (5, None, 0),
            ],
        ),
        (
            "country_leaders",
            {},
            [(None, 5, None), ("", 4, 2300), ("FRA", 1, 2500), ("NOR", 3, 2400)],
        ),
        ("strong_countries", {}, [("FRA", 2450), ("NOR", 2400)]),
        ("top_players", {"limit": 2}, [(1, 2500), (2, 2400)]),
        ("top_juniors", {}, [(2, 2400, 19)]),
        ("average_age", {}, [(30,)]),
        ("age_buckets", {}, [(10, 1), (20, 1), (30, 1), (40, 1)]),
        ("top_latest_ratings", {}, [(1, 2470), (2, 2450)]),
        ("top_yearly_progress", {}, [(1, 30)]),
        ("rank_diff", {}, [(1, 1, 1, 2, 1, 0)]),
        ("rank_diff", {"cross_year": True}, [(1, 1, 1, 2, 1, 0), (1, 12, 2, 1, 1, 1)]),
        (
            "rating_diff",
            {"max_gap": 1},
            [
                (1, 2024, 12, 2440, 2025, 1, 2460, 20),
                (1, 2025, 1, 2460, 2025, 2, 2490, 30),
            ],
        ),
        ("big_movers", {}, []),
        ("big_movers", {"min_places": 1}, [(1, 50, 2, 1)]),
        ("purge_orphan_players", {}, [(5, True)]),
    ],
)
def test_job_returns_expected_rows(spark, league, name, options, rows):
    assert (
        collect_sorted_rows(
            discover_jobs()[name](spark, league, **options).drop("name")
        )
        == rows
    )


def test_speed_leaderboard_can_include_unrated_players(spark, league):
    leaderboard = get_speed_leaderboard(
        read_table(spark, league, "players"), "elo_blitz", with_unrated=True
    )
    assert [row.player_id for row in leaderboard.collect()] == [3, 1, 2, 4, 5]


@pytest.mark.parametrize(
    ("name", "counts_as"),
    [
        ("player_score", (0, 0, 0)),
        ("tournament_points", (0,)),
        ("tournament_performance", (0.5,)),
        ("recent_form", ("D",)),
    ],
)
def test_unfinished_game_scoring(spark, tmp_path, name, counts_as):
    folder = write_tables(
        tmp_path, players=PLAYERS, games=make_rows(GAME_COLUMNS, (1, 1, 1, 2, "*"))
    )
    result = discover_jobs()[name](spark, folder).filter("player_id = 1")
    assert collect_sorted_rows(result.drop("tournament_id", "player_id", "name")) == [
        counts_as
    ]


def test_win_against_unknown_player_counts_in_points_but_not_standings(spark, tmp_path):
    games = make_rows(GAME_COLUMNS, (1, 1, 1, 99, "1-0"))
    folder = write_tables(tmp_path, players=PLAYERS, games=games)
    assert collect_sorted_rows(discover_jobs()["tournament_points"](spark, folder)) == [
        (1, 1, "P1", 1)
    ]
    assert (
        collect_sorted_rows(discover_jobs()["tournament_standings"](spark, folder))
        == []
    )


def test_single_player_has_percentile_zero(spark, tmp_path):
    folder = write_tables(tmp_path, players=PLAYERS[:1])
    assert collect_sorted_rows(discover_jobs()["rating_percentile"](spark, folder)) == [
        (1, "P1", 2500, 0)
    ]
