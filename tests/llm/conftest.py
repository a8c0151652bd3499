"""Small document tables that the tests make up."""

from __future__ import annotations

import random

import pytest

#: Words made up for the tests.
WORDS = ["ore", "tavin", "melu", "sorat", "quen", "dila", "pom", "rusk", "havel", "ino", "belt", "carom", "été", "straße"]


@pytest.fixture(scope="session")
def prose():
    """Made-up text of ``n`` words, the same for the same seed."""
    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.sample(WORDS, 2)) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Nulls in any column, empty, tiny and long texts, repeated rows, and
    columns whose names operators could use for themselves."""
    rows = [(1, prose(300, 1)), (1, prose(300, 1)), (2, prose(300, 1) + " end"), (3, None), (4, ""), (5, " \n\t "),
            (None, prose(300, 1)), (None, None), (6, "one"), (7, prose(20_000, 2)), (8, "\n".join([prose(8, 3)] * 90)),
            (9, "日本語 🙂 ١٢ \x00 <|endoftext|>")]
    return spark.createDataFrame(
        [(i, t, None if i == 2 else "x", None, len(t or ""), 7, "c", 0.5) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, length int, component string, score double")
