"""Synthetic text generators and comparison helpers for tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pandas as pd

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()


def prose(seed, words, line_words=12):
    """Generate sentences of random synthetic words, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + line_words]).capitalize() + "."
        for i in range(0, words, line_words)
    )


def apply_word_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return (doc_id, text) pairs that cover edge cases.

    Includes null, empty, blank and very long texts, special characters, exact and near-duplicate texts,
    a duplicate row, and null and int64 boundary IDs.
    """
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "One",
        "one",
        "two words",
        "É\u00a0é İ ß \u2028 \U0001f600\x00x\x1c\ufeff #*$%&|<>\r\n\r\n\nsame line\nsame line\nsame line\r",
        "a" * 30_000,
        "la " * 5_000,
        prose(1, 200_000),
        prose(2, 300),
        prose(2, 300),
        prose(2, 300).upper(),
        apply_word_edits(prose(2, 300), 3, 2),
    ]
    duplicate = (50, prose(4, 120))
    return [
        *enumerate(texts),
        duplicate,
        duplicate,
        (None, prose(5, 90)),
        (-(2**63), prose(6, 80)),
        (2**63 - 1, prose(6, 80)),
    ]


def split_words(text, lower=False):
    text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches a DuckDB query on the columns the query selects.

    The query can read the IDs and fold assignments of ``result`` from the ``folds`` view.
    """
    actual = result.toPandas()
    with duckdb.connect() as conn:
        conn.register("folds", actual)
        for table in ("documents", "pages"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(f"FROM ({sql}) ORDER BY 1").df()
    actual = actual[expected.columns].sort_values(
        expected.columns[0], ignore_index=True
    )
    assert len(expected) > 0
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)
