"""Random tables drawn from so few values that every awkward case turns up.

All names, move texts and corrupted CSV lines here are made up for the tests.
"""

import random
from datetime import UTC, date, datetime, timedelta

from rookledger.schemas import CSV_LAYOUTS, DATE, ID, INT, TABLE_SCHEMAS, STRING

STORED_PLAYER_IDS = [-3, 0, *range(1, 28), 2**40]
PLAYER_IDS = [*STORED_PLAYER_IDS[:-5], 2**40, 98, 99, None]
STORED_TOURNAMENT_IDS = [1, 2, 3, 4, 5, 2**35]
TOURNAMENT_IDS = [1, 1, 1, 2, 3, 4, 77, None]

RATINGS = [None, 0, 1500, 1500, 1549, 1550, 2000, 2400, 2400, 2651, 2800]
DATES = [
    None,
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 15),
    date(2025, 7, 1),
    date(2025, 7, 31),
]
NAMES = ["Ada", "Ada", " Ada ", "", 'Bé, "Z"', "Юра"]
TITLES = [None, "", "GM", "GM", "gm", "IM", "WGM"]
COUNTRIES = [None, "", " ", "AAA", "AAA", "aaa", "AAA ", "BBB"]
GENDERS = [None, "", "F", "F", "M", "M", "f", " M"]
MIDNIGHT = datetime(2025, 6, 1, tzinfo=UTC)
TIMESTAMPS = [
    MIDNIGHT + timedelta(seconds=s) for s in (-1, -0.5, 0, 3600, 86_399, 40 * 86_400)
]

VALUES = {
    **dict.fromkeys(["player_id", "white_id", "black_id"], PLAYER_IDS),
    **dict.fromkeys(["tournament_id", "entity_id"], TOURNAMENT_IDS),
    **dict.fromkeys(["rating", "elo_standard", "elo_rapid", "elo_blitz"], RATINGS),
    **dict.fromkeys(["name", "nom", "city", "location"], [*NAMES, None]),
    **dict.fromkeys(["title", "titre"], TITLES),
    **dict.fromkeys(["country", "pays", "category"], COUNTRIES),
    **dict.fromkeys(["gender", "sexe"], GENDERS),
    **dict.fromkeys(["round", "board", "start_no", "bye"], [None, 1]),
    **dict.fromkeys(
        ["deleted_at", "received_at", "submitted_at", "requested_at"], TIMESTAMPS
    ),
    **dict.fromkeys(
        ["age", "annee_naissance"], [None, 1990.0, 1990.9, -0.5, 1e12, float("nan")]
    ),
    "birth_year": [None, 0, 1950, 1996, 2005, 2006, 2016, 2034, 2040],
    "year": [None, 2023, 2024, 2024, 2024, 2025, 2025],
    "month": [None, 0, 1, 1, 2, 6, 7, 7, 11, 12, 12, 13],
    "fee_paid": [None, True, False],
    "result": [*["1-0", "0-1"] * 3, "1/2-1/2", "0.5-0.5", None, "", "*", "1-0 "],
    "termination": [None, "Classique", "Rapide", "Blitz"],
    "pgn": [
        None,
        "",
        " \r\n",
        "e4 e5",
        " e4\r\n\te5\n",
        "E4 e5",
        "e4\xa0e5",
        "e4\x0be5",
        "\x0c",
    ],
    "entity": ["tournament"],
    "delta": [None, -10, 10, 10, 5000],
    "kind": [
        *["adjust_rating", "withdraw"] * 12,
        "enter_top_players",
        "delete_player",
        "other",
    ],
    "batch_id": range(150),
}

# For each type: fields that are readable though unusual, then fields that are not.
EDGE_CASE_FIELDS = {
    ID: [
        " 7 ",
        "+7",
        "007",
        '"7"',
        "-3",
        "",
        '""',
        " ",
        "7.0",
        "1e3",
        "٧",
        "9" * 19,
        "7\t",
        "- 7",
    ],
    INT: [
        "2310.0",
        " -0.9",
        "2147483647.9",
        "",
        "2147483648",
        "12.",
        ".5",
        "1,5",
        "NaN",
        "0x1F",
    ],
    DATE: [
        " 2024-02-29 ",
        "",
        "2025-02-29",
        "2025-1-01",
        "2025-01-01T00",
        "0000-01-01",
        "2025",
    ],
    STRING: [
        '"a, b"',
        '"a ""b"""',
        '""""',
        " a ",
        "",
        '""',
        "#a",
        "a\\",
        "a\rb",
        '"a',
        'a"b',
        '"a" ',
    ],
}


def generate_messy_tables(seed):
    """Rows for every input table, keeping only the promises that ids are filled and unique."""
    pick = random.Random(seed)

    def row(table, **given):
        drawn = {
            name: pick.choice(VALUES.get(name, DATES))
            for name in TABLE_SCHEMAS[table].names
        }
        return drawn | given

    def numbered(table, count):
        key = TABLE_SCHEMAS[table].names[0]
        return [
            row(table, **{key: n}) for n in pick.sample(range(-5, 5 * count), count)
        ]

    def with_repeats(rows):
        repeated = rows + pick.choices(rows, k=len(rows) // 5)
        return pick.sample(repeated, len(repeated))

    requests = numbered("change_requests", 160)
    for request in requests[:40]:
        request |= {
            "kind": "add_player",
            "player_id": pick.choice([None, 1, *range(98, 150)]),
        }
    for request in requests[40:65]:
        new_id = pick.choice([None, None, None, 1, 77, 78, 2**36])
        request |= {"kind": "add_tournament", "tournament_id": new_id}
    for request, target in zip(requests[65:], [None, 2, 2, 5, 77]):
        request |= {"kind": "delete_tournament", "tournament_id": target}

    return {
        "players": [
            row("players", player_id=n, name=pick.choice(NAMES))
            for n in STORED_PLAYER_IDS
        ],
        "rankings": with_repeats([row("rankings") for _ in range(350)]),
        "tournaments": [
            row("tournaments", tournament_id=n) for n in STORED_TOURNAMENT_IDS
        ],
        "registrations": with_repeats([row("registrations") for _ in range(200)]),
        "games": numbered("games", 400),
        "deletions_log": numbered("deletions_log", 3),
        "players_import": numbered("players_import", 150),
        "rankings_import": numbered("rankings_import", 100),
        "game_submissions": with_repeats(numbered("game_submissions", 200)),
        "change_requests": requests,
        "csv_lines": _generate_csv_lines(pick),
    }


def _generate_csv_lines(pick):
    def field(column):
        if pick.random() < 0.12:
            return pick.choice(EDGE_CASE_FIELDS[column.dataType])
        usual = {
            ID: range(1, 150 if column.name == "game_id" else 15),
            INT: [0, 1, 1500, 2000, 2400],
            DATE: DATES[-4:],
            STRING: ["1-0", "0-1", "0.5-0.5", "é"],
        }
        return str(pick.choice(usual[column.dataType]))

    def line(columns):
        fields = [field(column) for column in [*columns, columns[0]]]
        return ",".join(
            fields[: pick.choice([0, 2, len(fields), *[len(columns)] * 20])]
        )

    lines = []
    layouts = [*CSV_LAYOUTS, *CSV_LAYOUTS, "unheard_of"]
    for file_no, layout in zip(pick.sample(range(1000), len(layouts)), layouts):
        columns, ending = CSV_LAYOUTS.get(layout, CSV_LAYOUTS["games"]), pick.choice(
            ["", "\r"]
        )
        for line_no in range(1, 70):
            text = line(columns) + ending
            lines.append(
                {"file_no": file_no, "line_no": line_no, "layout": layout, "line": text}
            )
    return pick.sample(lines, len(lines))
