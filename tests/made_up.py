"""Small test tables. All data is synthetic, including the deliberately invalid rows."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberkit.sources.tables import SCHEMAS

LARGE_ID = 6_000_000_000
NAN, INF = math.nan, math.inf
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
GOOD, BAD, PLAIN = (
    [f"{stem}{i}" for i in range(15)] for stem in ("good", "bad", "plain")
)


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing, non-consecutive ID to each row."""
    return [(LARGE_ID + 3 * i, *row) for i, row in enumerate(rows)]


def ad_bids(rng: Random) -> list[tuple]:
    rows = []
    for market, advertiser in product(("north", "south"), range(14)):
        budget = Decimal(rng.choice([3, 10, 10, 25, 60]))
        for keyword in rng.sample(range(16), 5):
            rows.append(
                (
                    market,
                    LARGE_ID + advertiser,
                    f"term {keyword}",
                    Decimal(rng.randint(1, 9)) / 10,
                    budget,
                )
            )
            budget = rng.choice([None, None, Decimal(99)])
    one = Decimal(1)
    return _add_row_numbers(
        [
            *rows,
            (*rows[0][:3], Decimal(5), None),
            ("north", None, "term 1", one, one),
            ("north", 1, None, one, Decimal(4)),
            ("north", 1, "term 2", one, Decimal(400)),
            ("north", 2, "term 2", Decimal(0), None),
            ("north", 2, "term 2", one, Decimal(9)),
            ("north", 3, "term 3", None, Decimal("0.5")),
            ("north", 3, "dear", one, None),
            ("north", 4, " padded", one, Decimal(-1)),
            ("quiet", 5, "", Decimal("0.0001"), Decimal(7)),
            ("nameless", None, "term 1", one, one),
            ("penniless", 6, "term 1", one, None),
        ]
    )


def ad_queries(rng: Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        " ",
        "TERM 1",
        f"\tterm 1{NO_BREAK_SPACE}\r",
        "dear",
        " padded",
        "term  2",
    ]
    keywords = [
        f"term {min(rng.randrange(18), rng.randrange(18))}" for _ in range(99)
    ] + edge_cases
    markets = ["north"] * 12 + ["south"] * 6 + ["penniless", "unknown"]
    return _add_row_numbers(
        [(rng.choice(markets), rng.choice(keywords)) for _ in range(1100)]
    )


def price_windows(rng: Random) -> list[tuple]:
    rows = []
    split_sizes = {
        "AAA": (16, 12, 9),
        "BBB": (6, 3, 2),
        "ONE": (1, 6, 2),
        "NEW": (0, 2, 2),
    }
    for symbol, counts in split_sizes.items():
        for split, count in zip(("train1", "train2", "test"), counts):
            for sample, horizon in product(range(count), (90, 180, 360)):
                trend = math.sin(sample * 2.1 + len(split))
                changes = [
                    trend * math.sin(i / 7) + rng.gauss(0, 1) for i in range(horizon)
                ]
                rows.append(
                    (sample, symbol, split, horizon, changes, trend + rng.gauss(0, 0.2))
                )
    valid_changes = rows[0][4]
    edge_cases = [
        (None, 1.0),
        (valid_changes[1:], 1.0),
        ([0.1] * 90, None),
        ([0.0, -0.0] * 45, 1.0),
    ]
    edge_cases += [
        ([invalid, *valid_changes[1:]], NAN) for invalid in (None, NAN, -INF)
    ]
    edge_cases += [(valid_changes, y) for y in (None, NAN, INF, 0.5)]
    for split, (i, window) in product(("train1", "test", ""), enumerate(edge_cases)):
        rows.append((100 + i, "AAA", split, 90, *window))
    return [
        *rows,
        (0, "EMPTY", "test", 0, [], 1.0),
        (0, "AAA", "test", 2, [1.0, 2.0], 1.0),
    ]


def auctions(rng: Random) -> list[tuple]:
    rows = []
    for i in range(400):
        category = rng.choice(
            ["Books", "books", "Computer", "Photography", "Zebra ", None]
        )
        open_price = round(rng.lognormvariate(2, 0.8), 2)
        competitive = int(rng.random() < (0.8 if category == "Photography" else 0.35))
        close_price = open_price * (1 + competitive * rng.random()) + rng.random()
        day = "Holiday" if i > 390 else rng.choice(["Mon", "Sat", "Sun", "Fri", None])
        categoricals = category, rng.choice(["US", "GBP", "Mon"])
        rows.append(
            (
                *categoricals,
                rng.randint(1, 40_000),
                rng.randint(-1, 9),
                day,
                close_price,
                open_price,
                competitive,
            )
        )
    for column, invalid in [
        (2, None),
        (3, None),
        (5, NAN),
        (5, None),
        (6, INF),
        (7, -1),
        (7, None),
    ]:
        rows.insert(
            rng.randrange(300), (*rows[0][:column], invalid, *rows[0][column + 1 :])
        )
    return _add_row_numbers([*rows, rows[-1]])


def plays(rng: Random) -> list[tuple]:
    rows = [
        (
            LARGE_ID + user,
            LARGE_ID + 4 * rng.randrange(12) + user % 4,
            rng.randint(0, 60),
        )
        for user in range(80)
        for _ in range(rng.randint(1, 24))
    ]
    rows += [(7, LARGE_ID + rng.randrange(60), 3) for _ in range(200)] + [
        (8, LARGE_ID, 1)
    ] * 500
    return [
        *rows,
        (None, 1, 1),
        (1, None, 1),
        (1, 1, None),
        (-LARGE_ID, 5, -7),
        (-LARGE_ID, 6, 2),
    ]


def media_catalog(rng: Random) -> list[tuple]:
    rows = [("artists", LARGE_ID + i, None, f"Artist {i}") for i in range(50)]
    rows += [
        ("artists", LARGE_ID, None, "Renamed\tnote"),
        ("artists", LARGE_ID + 1, None, None),
    ]
    aliases = [(50, 1), (50, 2), (51, 50), (52, 53), (53, 52)]
    rows += [
        ("aliases", LARGE_ID + alias, LARGE_ID + canonical, None)
        for alias, canonical in aliases
    ]
    rows += [("aliases", LARGE_ID + 50, None, None), ("aliases", None, 1, None)]
    for movie in range(1, 25):
        rows.append(("movies", movie, None, f"Title{movie} part two\t1999"))
        rows.append(("genres", movie, None, f"Genre{movie % 3}"))
        for feed in rng.choices(["directors", "actors", "actors"], k=4):
            rows.append((feed, movie, None, f" person:{rng.randrange(20)}\tSome Name"))
    rows += [
        ("movies", 1, None, " "),
        ("movies", 30, None, None),
        ("movies", None, None, "Lost"),
    ]
    rows += [
        ("directors", 2, None, IDEOGRAPHIC_SPACE),
        ("actors", 99, None, "extra"),
        ("genres", 3, None, "m3"),
    ]
    return _add_row_numbers([*rows, ("actors", None, None, "nobody")])


def ratings(rng: Random) -> list[tuple]:
    values = [
        0.0,
        0.5,
        1.5,
        2.5,
        3.0,
        3.49,
        3.5,
        4.0,
        4.5,
        10.0,
        1e300,
        NAN,
        -INF,
        None,
    ]
    users = [None, *range(LARGE_ID, LARGE_ID + 25)]
    movies = [None, *range(1, 27)]
    rows = [
        (
            rng.choice(["train"] * 3 + ["test"]),
            *map(rng.choice, (users, movies, values)),
            None,
        )
        for _ in range(600)
    ]
    return _add_row_numbers(
        [
            *rows,
            ("test", 1, 1, 4.0, None),
            ("train", 2, 99, 4.0, None),
            ("other", 3, 1, 1.0, None),
        ]
    )


def members(rng: Random) -> list[tuple]:
    rows = []
    for network, size in {"campus a": 70, "campus:é/b": 25, "007": 3}.items():
        for i in range(size):
            active_indices = {i % 4, 4 + rng.randrange(3), 7 + rng.randrange(5)}
            attrs = [
                float(index in active_indices) * (1 + 2 * (i % 11 == 0))
                for index in range(24)
            ]
            rows.append((network, None if i % 13 == 5 else f"Hall {i % 4}", attrs))
    edge_cases = [
        None,
        [1.0],
        [0.0] * 24,
        [NAN] + [1.0] * 23,
        [None] + [1.0] * 23,
        [-1.0] * 24,
    ]
    rows += [("campus a", "hall 0", attrs) for attrs in edge_cases]
    return _add_row_numbers([*rows, ("blank", None, None)])


def links(rng: Random) -> list[tuple]:
    ids = [rng.randrange(-LARGE_ID, LARGE_ID) for _ in range(260)]
    random_edges = [
        (ids[i], ids[rng.randrange(i)]) for i in range(1, 120) for _ in range(1 + i % 2)
    ]
    random_edges += [(vertex, ids[0]) for vertex in ids[60:160]] + list(
        pairwise(ids[159:200])
    )
    random_edges += [(ids[i], ids[rng.randrange(200, 260)]) for i in range(200, 240)]
    cliques = [
        (5 * c + a, 5 * c + b) for c in range(12) for a, b in combinations(range(6), 2)
    ]
    graphs = {
        "tangle": random_edges
        + random_edges[:20]
        + [(b, a) for a, b in random_edges[10:40]],
        "cliques": [
            *cliques,
            *pairwise([100, 101, 102, 103, 100]),
            (200, 200),
            (3, 3),
            (3, None),
        ],
        "": [(1, 2), (None, None)],
        "loops": [(1, 1)],
        "broken": [(None, 1)],
    }
    rows = [(network, *edge) for network, edges in graphs.items() for edge in edges]
    member_rows = members(Random(0))
    for a, b in combinations(member_rows, 2):
        if a[1] != "007" and rng.random() < (0.3 if a[1:3] == b[1:3] else 0.02):
            rows.append((a[1], *rng.sample([a[0], b[0]], 2)))
    return [*rows, ("campus a", member_rows[0][0], 1), rows[-1]]


def posts(rng: Random) -> list[tuple]:
    rows, now = [], datetime(2024, 3, 1)
    edge_case_bodies = [
        None,
        "",
        " ",
        "a 🙂b",
        "the the",
        f"GOOD1{IDEOGRAPHIC_SPACE}bad2\tgood3\nÉÉÉ  good4,",
        "🙂🙂🙂 both",
    ]
    edge_case_bodies.append(" ".join(rng.choices(PLAIN, k=2300)))
    tags = [None, "The/at-tl Dog/NN ./. a/b/c /x y/ z/N1 w/é", "-- x", ""]
    for i in range(330):
        label = rng.choice(["pos", "neg"])
        label_words, opposite_words = (GOOD, BAD) if label == "pos" else (BAD, GOOD)
        body = " ".join(
            rng.choices(
                label_words * 4
                + opposite_words
                + PLAIN * 3
                + ["the"] * 40
                + [f"rare{i}"],
                k=14,
            )
        )
        now += timedelta(seconds=rng.choice([0, 0.25, 5, 10, 90]))
        offset_seconds = rng.choice(
            [0, 1, -1, -300, 600, -600, -600.001, 601, -86_400, None]
        )
        posted_at = (
            None if offset_seconds is None else now + timedelta(seconds=offset_seconds)
        )
        split = rng.choice(["train"] * 5 + ["test"] * 3 + [None])
        body = (
            edge_case_bodies[i // 20 % len(edge_case_bodies)] if i % 20 == 0 else body
        )
        label = rng.choice([label] * 20 + ["unsure", None])
        rows.append(
            (
                rng.choice([1, 1, 1, None, i % 9]),
                now,
                posted_at,
                split,
                label,
                body,
                rng.choice(tags),
            )
        )
    rows = _add_row_numbers(rows)
    return rows + rows[::7] + rows[3:4] * 40


def word_vectors(rng: Random) -> list[tuple]:
    rows = []
    for polarity, words in ((1, GOOD), (-1, BAD), (0, PLAIN)):
        for word in words:
            vec = [
                round(rng.gauss(0.4 * polarity * (i < 8), 0.3), 3) for i in range(32)
            ]
            rows.append((word, rng.choice([None, 5, 5, rng.randrange(900)]), vec))
    base_vec = rows[0][2]
    rows += [(f"twin{i}", 5, base_vec) for i in range(14)] + [
        ("opposite", 1, [-x for x in base_vec])
    ]
    invalid_vectors = [
        None,
        base_vec[1:],
        [0.0] * 32,
        [NAN, *base_vec[1:]],
        [None, INF, *base_vec[2:]],
    ]
    rows += [(f"broken{i}", 7, vec) for i, vec in enumerate(invalid_vectors)]
    return [
        *rows,
        ("", 3, rows[1][2]),
        ("two words", 3, rows[2][2]),
        ("ééé", None, rows[3][2]),
    ]


def word_lists(rng: Random) -> list[tuple]:
    questions = [" ".join(rng.sample(GOOD + BAD, 4)) for _ in range(24)]
    lists = {
        "positive": [*GOOD, "good1", "both", "", "Good2", "good3 ", "broken2"],
        "negative": [*BAD, "both", "two words"],
        "stop": ["the", "the", "Plain1", "plain2 ", "good5"],
        "analogies": [
            *[
                "good1 good2 bad1 bad2",
                ": first ",
                *questions[:12],
                ": empty",
                ": first",
            ],
            *[
                *questions[12:],
                questions[12],
                f" BAD1\tbad1{NO_BREAK_SPACE}good0 twin0 ",
                "",
            ],
            *[
                "good0 opposite",
                "good0 opposite bad1 bad2",
                "good1 good2 good3",
                "x y z w",
            ],
            *["good1 good2 bad1 broken1", "good1 broken0 bad1 bad2", ":good1 a b c d"],
        ],
    }
    return _add_row_numbers(
        [(name, line) for name, lines in lists.items() for line in lines]
    )


def events(rng: Random) -> list[tuple]:
    start, rows = datetime(2024, 1, 1), []
    for series, count in {"long": 2300, "just": 91, "short": 90, None: 100}.items():
        for _ in range(count):
            event_time = start + timedelta(seconds=rng.randrange(900))
            rows.append((rng.randrange(50), event_time, series, rng.random()))
    rows += [(1, start, "long", invalid) for invalid in (None, NAN, INF)]
    return [*rows, *rows[:5], (1, None, "long", 1.0)]


def documents(rng: Random) -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        f"One two.{NO_BREAK_SPACE}Three\r\n\n four \n",
        "same",
        "same",
    ]
    return _add_row_numbers([(text,) for text in rng.choices(texts, k=40)])


def write_table(output_dir: Path, table_name: str, rows: list[tuple]) -> Path:
    """Write ``rows`` in random order to ``<table_name>.parquet`` and return ``output_dir``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        dict(zip(schema.names, row, strict=True))
        for row in Random(1).sample(rows, len(rows))
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )
    return output_dir


def write_tables(output_dir: Path) -> Path:
    """Write all synthetic tables and return ``output_dir``."""
    for table_name in SCHEMAS:
        write_table(output_dir, table_name, globals()[table_name](Random(0)))
    return output_dir
