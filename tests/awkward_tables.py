"""Small edge-case input tables with skewed keys, duplicates, ties, nulls and unusual strings.

All data is synthetic, including the deliberately malformed lines.
"""

import random
from datetime import datetime, timedelta

from shelfwise.operators.ratings import DEFAULT_ISBN
from shelfwise.sources.delivery import LAYOUTS

# The second character sorts last by code point but first by UTF-16 code unit.
UNICODE_CHARS = ["～", "\U0001f4da"]

AGES = [
    *["NULL"] * 8,
    *["25", "33", "40", "21", "20", "41", "1", "200"],
    *[" 30 ", "+22", "20.5", "40.9", "20.99999999999999999999", "0.5", "030"],
    *["0", "-3", "201", "30s", "3e1", "30.", "null", " NULL", "", "99999999999", None],
]
YEARS = [*["2008"] * 5, "2007", "2009", "1979", "2017", "N/A", "20081", "٢٠٠٨", None]
START = datetime(2024, 3, 4)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    isbns = [DEFAULT_ISBN, *(f"{i * 7:09d}X" for i in range(30)), *UNICODE_CHARS]
    isbns += [
        "",
        "7x",
        "0-000-00014-X",
        f"{DEFAULT_ISBN} ",
        DEFAULT_ISBN[1:],
        "junk",
        "X",
    ]
    isbns += [f"{i:010d}" for i in range(120)]
    user_ids = ["", *map(str, range(110))]
    tables = {
        "game_sales": [
            _generate_listing(rng, rank) for rank in rng.sample(range(-20, 900), 400)
        ],
        "book_ratings": _generate_ratings(rng, user_ids, isbns),
        "books": [
            _generate_book(rng, isbn)
            for isbn in rng.choices([*isbns[1:60], None], k=110)
        ],
        "book_users": [
            (user_id, rng.choice(["a, b; c", None]), rng.choice(AGES))
            for user_id in [*user_ids[:100], *rng.choices(user_ids, k=25), None]
        ],
        "book_requests": list(enumerate(_generate_requests(rng, isbns))),
    }
    tables["books"] += tables["books"][:10] * 2
    tables["book_users"].append(("0", None, "NULL"))
    events = [
        (
            rng.choice([*user_ids[:40], *["0"] * 20, "new", None]),
            rng.choice([*isbns[:12], rng.choice(isbns), None]),
            _generate_score(rng),
            rng.random() < 0.3,
        )
        for _ in range(400)
    ]
    ranks = [
        None,
        *(listing[0] for listing in tables["game_sales"][:50]),
        *range(900, 915),
    ]
    tables["rating_feed"] = _generate_change_feed(rng, events)
    tables["game_sales_feed"] = _generate_change_feed(
        rng, [_generate_listing(rng, rank) for rank in rng.choices(ranks, k=200)]
    )
    tables["csv_lines"] = _generate_csv_lines(rng, tables)
    return tables


def _generate_listing(rng: random.Random, rank: int | None) -> tuple:
    platform = rng.choice([*["Box"] * 6, "box", "Box ", "Cube", "Cube", "Mute", None])
    sales = rng.choices(
        [0.0, 0.1, 0.2, 0.3, 1.15, -0.1, None], [8, 8, 8, 8, 3, 1, 1], k=4
    )
    return (
        rank,
        rng.choice([*(f"Title {n}" for n in range(25)), 'A, "B"', "100%s", None]),
        platform,
        rng.choice(YEARS),
        rng.choice([*["Quest"] * 3, "quest", "", *UNICODE_CHARS, None]),
        rng.choice([*["Acme"] * 5, "N/A", "Beta", f"Rare {rank}", None]),
        *([None] * 4 if platform == "Mute" else sales),
    )


def _generate_score(rng: random.Random) -> int | None:
    return rng.choice([*[0] * 22, *[6, 7, 8] * 4, 1, 3, 4, 5, 9, 10, 11, -1, None])


def _generate_ratings(
    rng: random.Random, user_ids: list[str], isbns: list[str]
) -> list[tuple]:
    keys = [("0", isbn) for isbn in isbns] + [("1", isbn) for isbn in isbns[:90]]
    for i, user_id in enumerate(user_ids):
        cluster_isbns = isbns[1 + i % 3 * 11 :][:11]
        keys += [(user_id, isbn) for isbn in cluster_isbns if rng.random() < 0.72]
        keys += [
            (user_id, isbn) for isbn in rng.sample(isbns, rng.choice([0, 1, 2, 14]))
        ]
        if i % 3:
            keys.append((user_id, DEFAULT_ISBN))
    keys += (
        rng.choices(keys, k=80) + [(None, DEFAULT_ISBN), ("3", None), (None, None)] * 12
    )
    rows = [(*key, _generate_score(rng)) for key in keys]
    rows += [("2", isbns[50], 8)] * 40 + [
        ("4", isbns[2], 2_000_000_000),
        ("sour", isbns[1], 1),
    ]
    rng.shuffle(rows)
    return rows


def _generate_book(rng: random.Random, isbn: str | None) -> tuple:
    authors = [*(f"Author {n}" for n in range(12)), "ÖDÖN Á", " ödön á ", "  ", None]
    return (
        isbn,
        rng.choice(["Tale", "tale", 'A; "B"', "50%d", *UNICODE_CHARS, None]),
        rng.choice(authors),
        rng.choice([0, 1999, 2090, None]),
        rng.choice(["Pen &amp; Ink", "Leaf", "", None]),
        *rng.choices(["s", "m", None], k=3),
    )


def _generate_requests(rng: random.Random, isbns: list[str]) -> list[list]:
    arg_choices = [
        [*isbns[:14], isbns[50], "", "unknown", None],
        ["0.9", "0.98", "1", "0", "-1", ".95", "9.7e-1", "high", "", None],
        ["1", "2", "3", "5", "10", "+12", "30", "0", "-4", "7.5", "ten", None],
        ["0", "1", "2", "3", "02", "4", "-1", "99999999999", "2.0", None],
        ["surplus"],
    ]
    requests = [
        list(map(rng.choice, arg_choices[: rng.randint(0, 5)])) for _ in range(90)
    ]
    return requests + requests[:10]


def _generate_change_feed(rng: random.Random, changes: list[tuple]) -> list[tuple]:
    day = timedelta(hours=24)
    delays = [
        timedelta(0),
        timedelta(minutes=5),
        day,
        day + timedelta(microseconds=1),
        9 * day,
    ]
    rows = []
    for change_id, change in enumerate(changes):
        event_time = START + timedelta(hours=18 * rng.randrange(20))
        rows.append(
            (
                change_id,
                *change,
                event_time,
                event_time + rng.choice([*delays, -5 * day]),
            )
        )
    return rows + rng.choices(rows, k=40) + rows[:1] * 100


def _generate_csv_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    sources = zip(
        LAYOUTS.values(), ["game_sales", "book_ratings", "books", "book_users"]
    )
    numeric_edge_cases = [
        "+7",
        "007",
        "1.5",
        "5.",
        ".5",
        "1e3",
        " 4",
        "NaN",
        "ten",
        "3000000000",
        "9" * 20,
    ]
    files = {("notes", "notes.csv"): ["a;;b", "01;2", "3;x;"]}
    for layout, table in sources:
        separator = layout.separator

        def format_field(value: object) -> str:
            text = "" if value is None else str(value)
            if separator in text or '"' in text or rng.random() < 0.2:
                return '"' + text.replace('"', '\\"') + '"'
            return text

        def format_line(values: list) -> str:
            return separator.join(map(format_field, values))

        columns, rows = layout.names, [list(row) for row in tables[table]]
        corrupted_rows = [
            [*row[:i], edge_case, *row[i + 1 :]]
            for row, edge_case in zip(rows, numeric_edge_cases)
            for i in range(len(row))
        ]
        contents = {
            "plain": [
                format_line(columns),
                *map(format_line, rows[::2]),
                "",
                "   ",
                format_line(columns),
                separator * 2,
            ],
            "turned": ["", " ", format_line(["Extra", *map(str.upper, columns[::-1])])]
            + [format_line(["x", *row[::-1]]) for row in rows[1::2]],
            "ragged": [
                format_line(columns),
                format_line(rows[0][:1]),
                format_line(rows[1][:-1]),
                format_line(rows[2] * 2),
                "\t",
            ],
            "spoiled": [format_line(columns), *map(format_line, corrupted_rows)],
            "lacking": [
                format_line(columns[1:-1]),
                *(format_line(row[1:-1]) for row in rows[:3]),
            ],
            "bare": [format_line(columns)],
            "blank": ["", "  "],
        }
        for name, lines in contents.items():
            files[layout.dataset, f"{layout.dataset}/{name}.csv"] = lines
    lines = [
        (name, line_number, dataset, text)
        for (dataset, name), file_lines in files.items()
        for line_number, text in enumerate(file_lines, start=1)
    ]
    rng.shuffle(lines)
    return lines
