"""Repeated stretches of words against trying every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm.periodic_runs import Grammar, find_runs, with_runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    """Every run by its definition: ``(start, length, period)``."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng: random.Random) -> list[int]:
    """Random numbers with cycles among them, also cycles of cycles."""
    text: list[int] = []
    for _ in range(rng.randint(0, 5)):
        cycle = [rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
        text += cycle * rng.randint(1, 7) + cycle[:rng.randint(0, 8)]
        text += [rng.randint(0, 2) for _ in range(rng.randint(0, 6))]
    return text * rng.choice([1, 1, 1, 4, 5])


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_trying_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(60)]
    got = find_runs([np.array(t, np.int64) for t in texts])
    want = [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t)]
    assert list(map(tuple, got.tolist())) == want


def test_agreement_of_any_two_places():
    rng = random.Random(5)
    text = np.array([0, *(2 + x for x in made_up(rng) + made_up(rng) * 2), 1], np.int64)
    pairs = np.array([(i, j) for i in range(len(text)) for j in range(len(text)) if i != j])
    for step in (1, -1):
        got = Grammar(text, 2).agree(pairs[:, 0], pairs[:, 1], step)
        for (i, j), n in zip(pairs.tolist(), got.tolist(), strict=True):
            assert all(text[i + k * step] == text[j + k * step] for k in range(n))
            assert text[i + n * step] != text[j + n * step]


def test_documents_keep_the_first_round_of_each_run(spark, odd_documents):
    """The texts are made up."""
    texts = {20: "a b " * 5 + "end", 21: "x\x85y\xa0 " * 4, 22: "la " * 5, 23: "la\n\tla la  la la la"}
    docs = odd_documents.select("doc_id", "text", F.lit(3).alias("runs")).unionByName(
        spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, runs int"))
    rows = with_runs(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row["text"] or "").encode().split()
        runs = [tuple(run) for run in row["repetition"]["runs"]]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["runs"] == 3 and row["repetition"]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert len(words) > 5000 or runs == plain_runs(words)
    by_id = {row["doc_id"]: row["repetition"]["collapsed"] for row in rows}
    assert [by_id[i] for i in (20, 22, 23)] == ["a b end", "la la la la la", "la"]
    assert with_runs(docs.limit(0)).count() == 0
