"""Small test tables covering data quality edge cases. All titles, text and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_RATING = {"user_id": _ID, "item_id": _ID, "rating": _NUMBER}
_CSV_LINE = {"file_name": _TEXT, "line_no": _ID, "dataset": _TEXT, "line_text": _TEXT}
COLUMNS = {
    "ratings": {**_RATING, "rated_at": pa.timestamp("us", "UTC")},
    "movies": {"item_id": _ID, "title": _TEXT},
    "newcomer_ratings": _RATING,
    "rating_updates": {"seq": _ID, **_RATING},
    "user_factors": {"user_id": _ID, "features": pa.list_(pa.float32())},
    "item_factors": {"item_id": _ID, "features": pa.list_(pa.float32())},
    "user_profiles": {
        "user_id": _ID,
        "entries": pa.list_(pa.struct({"item_id": _ID, "rating": _NUMBER})),
    },
    "api_requests": {
        "request_id": _ID,
        "user_id": _ID,
        **dict.fromkeys(("route", "id_text", "rating_text", "search_text"), _TEXT),
    },
    "rating_lines": _CSV_LINE,
    "movie_lines": _CSV_LINE,
    "text_lines": {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT},
}

# Include IDs that collide when truncated to 32 bits, and the 64-bit boundary values.
USERS = [0, 1, 2**32 + 1, -5, 2**63 - 1, -(2**63), 2**31 - 1, 2**31, *range(10, 72)]
ITEMS = [12, 7, 2**32 + 7, -3, 2**63 - 1, 0, 1, *range(20, 73)]
HOT_USER, HOT_ITEM, RATES_EVERYTHING = 0, 12, 10
JUST_ELIGIBLE, JUST_SHORT = 100, 101

_TITLES = [
    None,
    "",
    " ",
    "Harbor, The (1972)",
    '"Harbor',
    '""Twice Quoted',
    "100% Harbor_Light (1999)",
    "back\\slash .* (2001)",
    "Caf\u00e9 Harbor (1980)",
    "Cafe\u0301 Harbor (1980)",
    "\u6e2f\u306e\u706f\u308a\u3068\u591c \U0001f3ac (2010)",
    "tab\tbed  harbor\u00a0light",
    "na " * 400 + "Finale",
    *["The Same Old Story (1950)"] * 20,
]
_SEARCHES = [
    *(
        None,
        "",
        " ",
        "\t",
        "%",
        "_",
        ".*",
        "\\",
        '"',
        "e",
        "(19",
        "Harbor",
        "harbor",
        "HARBOR",
    ),
    *("Harbor,", "Harbor, ", "Harbor, T", "Harbor, The (1972)", "Harbor, The (1972) "),
    *(
        "Caf\u00e9",
        "Cafe",
        "\u706f",
        "\u306e\u706f\u308a\u3068",
        "\U0001f3ac",
        "Same Old Story",
    ),
    *(
        "story  THE story",
        "old harbor",
        "Same Old Stor!",
        "na " * 399 + "Fin",
        "na " * 401,
    ),
]
_NUMBERS = [
    *(
        None,
        "",
        "undefined",
        "12",
        " 12",
        "12 ",
        "+12",
        "0012",
        "12.9",
        "12abc",
        "12e2",
        "-3",
    ),
    *(
        "\u00a012",
        "\t12\n",
        "\uff11\uff12",
        ".5",
        "- 3",
        "0",
        "-0",
        "999",
        str(2**32 + 7),
    ),
    *(str(2**63 - 1), str(2**63), "0" * 40 + "7"),
]
_RATING_LINES = [
    *(
        "",
        " ",
        "1",
        "1,2",
        "1,2,",
        ",,",
        "1;2;3",
        '"1","2","3"',
        "a,2,3",
        "1,b,3",
        "1,2,NaN",
    ),
    *(
        "1,2,Infinity",
        "1,2,1e999",
        "7.9,2x,.5",
        " 1,\u00a02,\t4.,9,9",
        "1,2,35e-1",
        "1,2,4 stars",
    ),
    *(
        "1,2,4e",
        "1,2,-7",
        "1,2,.",
        f"{2**63},2,3",
        f"{2**63 - 1},-2,+3",
        "user,item,rating",
    ),
]
_MOVIE_LINES = [
    *(
        "",
        "5",
        "5,",
        "x,No Id,Drama",
        '2,"Harbor, The (1972)",C',
        '3,"Say ""Hi"", Sam (2001)",D',
    ),
    *(
        '4,"Unclosed, (1999),E',
        '4,"Closed" early,E',
        '6,Stray "quote",F',
        '8,"",G',
        '9,"End"',
    ),
    *(
        '11,"back\\",H',
        "13,Comma, unquoted,I",
        " 14.5, padded ,J",
        "2,Second Title",
        '15,"""',
    ),
]
_TEXT_LINES = [
    *(
        "",
        "   ",
        "The  the the,",
        "a\tb \t",
        "\u00a0 \u3000 x\u00a0y",
        "Caf\u00e9 CAFE\u0301",
    ),
    *("\u041c\u0418\u0420 \u043c\u0438\u0440", "la " * 1500, "The  the the,"),
]


def write(output_dir, rows_by_table):
    """Write every table to Parquet with its given rows and return the output directory path."""
    for table_name in COLUMNS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_table(path, table_name, rows):
    records = [dict(zip(COLUMNS[table_name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)


def edge_case_rows():
    """Return deterministic edge case rows, keyed by table name."""
    rng = random.Random(7)
    catalog = [*ITEMS[:-2], JUST_ELIGIBLE, JUST_SHORT, 500]
    titles = [
        *_TITLES,
        *(f"Story {n} of the Harbor ({1950 + n})" for n in range(len(catalog))),
    ]
    return {
        "ratings": _make_ratings(rng),
        "movies": list(zip(catalog, titles)),
        "newcomer_ratings": _make_newcomer_ratings(rng),
        "rating_updates": _make_updates(rng),
        "user_factors": _vectors(rng, [*USERS[:-4], 900]),
        "item_factors": _vectors(
            rng, [*ITEMS[:30], *ITEMS[33:], JUST_ELIGIBLE, JUST_SHORT]
        ),
        "user_profiles": [
            (1001, None),
            (1002, []),
            (1003, [None, (None, 4.0), (20, None), (21, NAN)]),
            (1004, [(20, 9.0), (20, 3.0), (999, 5.0), (22, 10.0)]),
            (1005, [(23, 1.0)]),
        ],
        "api_requests": _make_requests(rng),
        "rating_lines": _make_rating_files(rng),
        "movie_lines": _make_movie_files(),
        "text_lines": [
            (f"{n % 3}.txt", n, line) for n, line in enumerate(_TEXT_LINES, start=1)
        ],
        "documents": list(enumerate([None, "one\r\ntwo\rOne\n\nthree", *_TEXT_LINES])),
    }


def _skewed_choice(rng, hot_key, keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _skewed_pair(rng, users, items):
    return _skewed_choice(rng, HOT_USER, users), _skewed_choice(rng, HOT_ITEM, items)


def _random_rating(rng, user, item):
    return (2 + user % 3 * (item % 3) + user % 2 * (item % 4) + rng.randrange(2)) / 2


def _make_ratings(rng):
    pairs = [_skewed_pair(rng, USERS, ITEMS) for _ in range(3000)]
    pairs += [(RATES_EVERYTHING, item) for item in ITEMS]
    pairs += [(user, JUST_ELIGIBLE) for user in USERS[:25]]
    pairs += [(user, JUST_SHORT) for user in USERS[:24]]
    rows = [(user, item, _random_rating(rng, user, item)) for user, item in pairs]
    rows += [
        (None, 7, 3.0),
        (1, None, 3.0),
        (None, None, None),
        (1, 7, 50.0),
        (1, 7, -1.25),
    ] * 2
    rows += [(1, JUST_SHORT, value) for value in (None, NAN, INF, -INF)] + [
        (800, 801, 2.0)
    ]
    rng.shuffle(rows)
    new_year = datetime(2023, 1, 1, tzinfo=timezone.utc)
    timestamps = [new_year + timedelta(days=days) for days in range(-300, 90, 5)]
    timestamps += [None, new_year - timedelta(microseconds=1)]
    return [(*row, rng.choice(timestamps)) for row in rows]


def _make_newcomer_ratings(rng):
    users = [1, 200, 201, 202, 2**40]
    rows = [
        (u, i, float(rng.randint(1, 10))) for u in users for i in rng.sample(ITEMS, 14)
    ]
    return [
        *rows,
        (200, JUST_SHORT, 8.0),
        (203, 7, None),
        (203, 12, NAN),
        (204, 999, 6.0),
    ]


def _make_updates(rng):
    users = [*USERS[:12], 200, 201, 300]
    items = [*ITEMS, JUST_SHORT, 999]
    rows = [(*_skewed_pair(rng, users, items), rng.randint(1, 10)) for _ in range(400)]
    rows += [
        (300, JUST_SHORT, 9),
        (301, 999, 9),
        (None, 7, 5),
        (1, None, 5),
        (1, 7, 99),
    ]
    rows += [(HOT_USER, HOT_ITEM, None), (HOT_USER, HOT_ITEM, NAN)]
    updates = [(seq, *row) for seq, row in enumerate(rows)]
    updates_with_duplicates = updates + updates[::3]
    rng.shuffle(updates_with_duplicates)
    return updates_with_duplicates


def _vectors(rng, ids):
    """Generate vectors in steps of 1/8 for exact dot products. A third are identical and one is zero."""
    vectors = [[rng.randint(-8, 12) / 8 for _ in range(12)] for _ in ids]
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    vectors[4] = [0.0] * 12
    vectors[5] = [2 * component for component in vectors[1]]
    return list(zip(ids, vectors))


def _make_requests(rng):
    rows = [
        ("search", None, None, text)
        for text in [*_SEARCHES, *_SEARCHES, *["Harbor"] * 45]
    ]
    ids = [*_NUMBERS, *_NUMBERS, *["12"] * 45]
    rows += [
        (route, text, None, None) for route in ("title", "predict") for text in ids
    ]
    rows += [("rate", text, rng.choice(_NUMBERS), None) for text in ids * 2]
    rows += [("top25", None, None, None)] * 150
    users = [*USERS[:12], None, 900, 12345]
    return [
        (n, _skewed_choice(rng, HOT_USER, users), *row) for n, row in enumerate(rows)
    ]


def _make_file_rows(file_name, lines):
    return [
        (file_name, n, file_name.split("/")[0], line)
        for n, line in enumerate(lines, start=1)
    ]


def _make_rating_files(rng):
    def make_lines(count):
        pairs = [(rng.randrange(40), rng.randrange(20, 52)) for _ in range(count)]
        return [
            f"{user},{item},{_random_rating(rng, user, item)},0" for user, item in pairs
        ]

    header = "userId,movieId,rating,timestamp"
    return [
        *_make_file_rows(
            "small/ratings-0.csv", [header, *make_lines(500), header, *_RATING_LINES]
        ),
        *_make_file_rows(
            "complete/ratings-0.csv",
            [header, *make_lines(1200), *[""] * 60, header, "1,2,3"],
        ),
        *_make_file_rows(
            "complete/ratings-1.csv", ["1,2,3", *_RATING_LINES, "1,2,3", "1,2,3 "]
        ),
        *_make_file_rows("complete/ratings-2.csv", [header]),
        *_make_file_rows("complete/ratings-3.csv", ["", header, "4,5,1", "4,5,1", ""]),
    ]


def _make_movie_files():
    header = "movieId,title,genres"
    valid_lines = [f"{item},Story {item} (1990),Drama" for item in range(20, 51)]
    return [
        *_make_file_rows("small/movies-0.csv", [header, *valid_lines[:5], header]),
        *_make_file_rows(
            "complete/movies-0.csv",
            [header, *valid_lines, *_MOVIE_LINES, header, valid_lines[0]],
        ),
        *_make_file_rows(
            "complete/movies-1.csv",
            ["60,Taken For A Header,Drama", "21,Another Name,Drama"],
        ),
    ]
