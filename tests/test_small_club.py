"""Tests for audit, career and report jobs against hand-computed results for a small club."""

from datetime import date

import pytest

from rookledger.catalog import discover_jobs
from tests.support import (
    assert_same_rows,
    in_order,
    make_rows,
    collect_sorted_rows,
    write_tables,
)

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))

TABLES = {
    "players": make_rows(
        "player_id name title country rating birth_year gender",
        (1, "Ada", "GM", "FRA", 2400, 1995, "F"),
        (2, "Bo", "", "FRA", 2100, 2010, "M"),
        (3, "Cy", None, "NOR", 2100, None, "M"),
        (4, "Di", None, None, None, 2005, "F"),
    ),
    "rankings": make_rows(
        "player_id year month rating",
        (1, 2024, 1, 2450),
        (1, 2024, 12, 2380),
        (1, 2025, 1, 2400),
        (1, 2025, 1, 2390),
        (2, 2024, 12, 2390),
        (2, 2025, 1, 2000),
        (3, 2025, 2, 2000),
        (3, 2025, 2, 2000),
    ),
    "tournaments": make_rows(
        "tournament_id name category", (1, "Open", "FRA"), (2, "Cup", "FRA")
    ),
    "registrations": make_rows(
        "tournament_id player_id fee_paid",
        (1, 1, True),
        (1, 1, False),
        (1, 2, None),
        (1, 4, True),
        (2, 1, False),
    ),
    "games": make_rows(
        "game_id tournament_id white_id black_id result game_date pgn",
        (1, 1, 1, 2, "0-1", JAN, "1. e4 e5"),
        (2, 1, 2, 3, "0.5-0.5", MAR, " 1.  e4\r\ne5\t"),
        (3, 1, 3, 1, "0-1", JAN, "1. E4 e5"),
        (4, 9, 3, 3, "*", None, " "),
        (5, 9, 1, 7, None, APR, ""),
    ),
    "players_import": make_rows(
        "arrival_no list_date player_id nom titre pays",
        (1, JAN, 1, "Ada", "", "FRA"),
        (2, APR, 1, "Ada", "IM", "FRA"),
        (3, FEB, 1, "Ada", "FM", "ESP"),
        (4, FEB, 1, None, "IM", "NOR"),
        (5, MAY, 1, "Ada", "GM", ""),
    ),
}

# Ada is rated 400 points above Bo in January, so her expected Elo score is 10/11.
EXPECTED = {
    "check_domains": [
        ("games", 2, "bad_result"),
        ("games", 4, "bad_result"),
        ("games", 4, "self_play"),
        ("players_import", 4, "null_name"),
    ],
    "check_unique_keys": [
        ("rankings", None, 1, 2025, 1, 2, 2),
        ("rankings", None, 3, 2025, 2, 2, 1),
        ("registrations", 1, 1, None, None, 2, 2),
    ],
    "duplicate_pgn": [(1, 1, 2), (2, 1, 2)],
    "stale_current_ratings": [(2, 2100, 2025, 1, 2000), (3, 2100, 2025, 2, 2000)],
    "rating_trends": [
        (1, 2024, 1, 2450, 2450, 2450, None),
        (1, 2024, 12, 2380, 2415, 2450, None),
        (1, 2025, 1, 2400, 2390, 2450, -50),
        (2, 2024, 12, 2390, 2390, 2390, None),
        (2, 2025, 1, 2000, 2195, 2390, None),
        (3, 2025, 2, 2000, 2000, 2000, None),
    ],
    "monthly_movers": [(2025, 1, 1, "Ada", 20, 2, 1), (2025, 1, 2, "Bo", -390, 1, 2)],
    "federation_changes": [(1, FEB, JAN, "FRA", "NOR"), (1, APR, FEB, "NOR", "FRA")],
    "title_history": [
        (1, JAN, FEB, None, 1),
        (1, FEB, MAY, "IM", 2),
        (1, MAY, None, "GM", 1),
    ],
    "player_profile": [
        (1, "Ada", "FRA", 2400, 1, 1, 1, 1, 0, 1, "DWL", 2450, 2),
        (2, "Bo", "FRA", 2100, 2, 2, 1 / 3, 1, 1, 0, "DW", 2390, 1),
        (3, "Cy", "NOR", 2100, 3, 1, 1 / 3, 0, 1, 1, "DDLD", 2000, 0),
        (4, "Di", None, None, 4, 1, 0, 0, 0, 0, None, None, 1),
    ],
    "country_report": [
        ("FRA", 2, 1, 1, 1, 2250, 22.5, 1, 2400, 2),
        ("NOR", 1, 0, 0, 0, 2100, None, 3, 2100, 0),
    ],
    "tournament_report": [
        (1, "Open", 3, 1, 1, 2250, 3, 1, 2, 1.5),
        (2, "Cup", 1, 1, 1, 2400, 0, 0, None, None),
    ],
    "ratings_at_game_time": [
        (1, 1, 2, 2400, 2000, True),
        (2, 2, 3, 2000, 2000, False),
        (3, 3, 1, None, 2400, None),
        (4, 3, 3, None, None, None),
        (5, 1, 7, 2400, None, None),
    ],
    "elo_changes": [
        (1, 2025, 1, 1, 0, 10 / 11, 2400, 2400 - 200 / 11),
        (2, 2025, 1, 1, 1, 1 / 11, 2000, 2000 + 200 / 11),
        (2, 2025, 3, 1, 0.5, 0.5, 2000, 2000),
        (3, 2025, 3, 1, 0.5, 0.5, 2000, 2000),
    ],
    "top_tournament_performers": [
        (1, 1, "Ada", 0.5),
        (1, 2, "Bo", 0.75),
        (1, 3, "Cy", 0.25),
        (9, 1, "Ada", 0.5),
        (9, 3, "Cy", 0.5),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, name):
    result = discover_jobs()[name](spark, write_tables(tmp_path, **TABLES))
    assert_same_rows(collect_sorted_rows(result), in_order(EXPECTED[name]))
