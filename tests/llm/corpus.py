"""Small test corpora. All text is synthetic."""

import math
import random
import re
from collections import Counter

from emberkit.runtime import create_local_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "block text_key key row size digest kept score label fingerprint length position place order"
).split()

_SYLLABLES = "an be cö du é fi go 語 Ha ki".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def generate_text(rng: random.Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [". ", ", ", "\n"]) for word in words
    ).strip()


def make_edge_case_rows(seed: int = 1) -> list[tuple]:
    """Build exact and near duplicates, shared passages, and null, empty, long and repeated rows."""
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    page = generate_text(rng, 400)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {passage} {generate_text(rng, i % 9)}"
        for i in range(30)
    ]
    texts += [page] * 4 + [f"{page} {generate_text(rng, 1)}" for _ in range(4)]
    texts += [
        page.replace(" ", " \t"),
        page.upper(),
        page[:300],
        page[200:900],
        passage[:49],
    ]
    texts += [None, None, "", " \r\n\x0b\x0c", "one", "One  two", "no break here"]
    texts += [
        "a" * 200,
        "a" * 50,
        "la " * 60,
        "la " * 13,
        "\0" * 70,
        "x" + "\0" * 55,
        "😀 " * 30,
    ]
    texts += [generate_text(rng, 12_000) + " " + passage]
    ids = rng.sample(range(-50, 500), len(texts) - 1) + [2**62]
    sources = ["web"] * 4 + ["Books", "é", "", None]
    rows = [(i, text, rng.choice(sources)) for i, text in zip(ids, texts)]
    duplicate = (900, generate_text(rng, 70), "web")
    return [
        *rows,
        duplicate,
        duplicate,
        (900, page, None),
        (None, page, "web"),
        (None, None, None),
    ]


def frame(spark, rows, schema: str = SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    extra_cols = [f"'extra' AS `{name}`" for name in INTERNAL_COLUMN_NAMES]
    return (
        create_local_df(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)
    )


def counted(rows) -> Counter:
    return Counter(map(tuple, rows))
