"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad.  A line's own features and those of
its neighbours speak for one or the other, and so does the state of the line
before.  Forward and backward passes give each line's chance of being good, and
a document's quality is their mean weighted by the lines' lengths.

Only whole documents have labels.  Lines start with the label of their document;
then, in bad documents, those that the model takes for good are relabelled and
it is fitted again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches
from tickframe.llm.labelled import fit_logistic, labelled_rows, logistic

SYMBOLS = re.compile(rb"[!-+/:-@\[-`{-~]")
#: Bounds that divide each measure of a line into ranges, one feature each.
RANGES = {
    "words": (1, 2, 4, 10, 40), "distinct words": (.2, .5, .7, .85, .95), "words like the last": (.001, .1, .4),
    "upper-case words": (.02, .2, .6, .9), "symbols": (.001, .01, .03, .08, .15), "digits": (.001, .05, .2),
    "bytes a word": (3, 4.5, 6, 8, 12), "copies of the line": (2, 4), "commonest word": (.05, .1, .2, .5),
}
WIDTH = sum(len(bounds) + 1 for bounds in RANGES.values())


def line_measures(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The measures of each line in the order of ``RANGES``, and its length."""
    lines = text.split(b"\n")
    copies = Counter(lines)
    rows = []
    for line in lines:
        words = line.split()
        n, size = max(len(words), 1), max(len(line), 1)
        counts = Counter(words)
        rows.append((len(words), len(counts) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
                     sum(map(bytes.isupper, words)) / n, len(SYMBOLS.findall(line)) / size,
                     sum(map(line.count, b"0123456789")) / size, size / n, copies[line] if words else 1,
                     (max(counts.values(), default=0) - 1) / n))
    return np.array(rows, np.float64), np.array([max(len(line), 1) for line in lines], np.float64)


def features(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Feature numbers of each line: its own ranges, then those of the line
    before and after.  ``first`` marks the first line of each document."""
    own, offset = np.zeros(measures.shape, np.int64), 0
    for column, bounds in enumerate(RANGES.values()):
        own[:, column] = np.searchsorted(bounds, measures[:, column], "right") + offset
        offset += len(bounds) + 1
    before, after = np.roll(own, 1, 0) + WIDTH, np.roll(own, -1, 0) + 2 * WIDTH
    before[first] = 3 * WIDTH  # no such line
    after[np.roll(first, -1)] = 3 * WIDTH
    return np.hstack([own, before, after])


@dataclass
class LineField:
    """Weights of the features for a good line, of two neighbours by their
    states (bad, good), and of the logistic curve from mean to score."""

    weights: np.ndarray
    links: np.ndarray
    curve: np.ndarray


def chain_chances(good: np.ndarray, links: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and the expected number of neighbours
    in each pair of states, for documents that begin at ``starts``.

    All documents take a step at a time; the long ones go on alone.
    """
    sizes = np.diff(np.append(starts, len(good)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    local = np.column_stack([np.zeros(len(good)), good])
    ahead, back = local.copy(), np.zeros_like(local)
    for step, n in enumerate(alive[1:], 1):
        at = starts[:n] + step
        was = ahead[at - 1]
        ahead[at] += np.logaddexp(was[:, :1] + links[0], was[:, 1:] + links[1])
        ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    for step in range(len(alive) - 1, 0, -1):
        at = starts[:alive[step]] + step
        then = (back[at] + local[at])[:, None, :] + links
        back[at - 1] = np.logaddexp(then[..., 0], then[..., 1])
        back[at - 1] -= back[at - 1].max(axis=1, keepdims=True)
    both = ahead + back
    inner = np.ones(len(good), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + links + (local[at] + back[at])[:, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -50, 50))), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


#: A text's lines: their measures and their lengths.
Lines = tuple[np.ndarray, np.ndarray]


def _measured(texts: list[Lines]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(lengths) for _, lengths in texts])
    starts = np.cumsum(sizes) - sizes
    first = np.zeros(sizes.sum(), bool)
    first[starts] = True
    return features(np.vstack([m for m, _ in texts]), first), np.concatenate([n for _, n in texts]), starts


def mean_chances(texts: list[bytes], field: LineField) -> np.ndarray:
    """The length-weighted mean chance of a good line in each text."""
    return _mean_chances(_measured([line_measures(t) for t in texts]), field)


def _mean_chances(measured: tuple[np.ndarray, np.ndarray, np.ndarray], field: LineField) -> np.ndarray:
    numbers, lengths, starts = measured
    chances, _ = chain_chances(field.weights[numbers].sum(axis=1), field.links, starts)
    return np.add.reduceat(chances * lengths, starts) / np.add.reduceat(lengths, starts)


def fit(texts: list[Lines], labels: np.ndarray, rounds: int = 3, steps: int = 60) -> LineField:
    """Fit to documents labelled 1 (good) or 0 by climbing the likelihood of
    their lines' states.  Without documents of both kinds every score is 0.5."""
    field = LineField(np.zeros(3 * WIDTH + 1), np.zeros((2, 2)), np.zeros(2))
    if len(set(labels.tolist())) < 2:
        return field
    numbers, lengths, starts = measured = _measured(texts)
    document = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(lengths))))
    states = labels[document].astype(np.float64)
    inner = np.flatnonzero(document[1:] == document[:-1])
    for _ in range(rounds):
        seen = np.zeros((2, 2))
        np.add.at(seen, (states[inner].astype(int), states[inner + 1].astype(int)), 1)
        rate_w, rate_l = np.full(len(field.weights), .1), np.full((2, 2), .1)
        last_w, last_l = np.zeros(len(field.weights)), np.zeros((2, 2))
        for _ in range(steps):
            chances, pairs = chain_chances(field.weights[numbers].sum(axis=1), field.links, starts)
            slope_w = np.bincount(numbers.ravel(), np.repeat(states - chances, numbers.shape[1]), len(field.weights)) - field.weights
            slope_l = seen - pairs - field.links
            # steps grow while a slope keeps its sign and shrink when it turns
            rate_w = np.clip(rate_w * np.where(slope_w * last_w < 0, .5, 1.2), 1e-6, .5)
            rate_l = np.clip(rate_l * np.where(slope_l * last_l < 0, .5, 1.2), 1e-6, .5)
            field.weights, field.links = field.weights + rate_w * np.sign(slope_w), field.links + rate_l * np.sign(slope_l)
            last_w, last_l = slope_w, slope_l
        own = 1 / (1 + np.exp(-np.clip(field.weights[numbers].sum(axis=1), -50, 50)))
        states = np.where(labels[document] == 1, 1.0, (own > .9).astype(np.float64))
    means = _mean_chances(measured, field)
    field.curve = fit_logistic(means[:, None], labels)
    return field


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 4000,
                doc_id: str = "doc_id", text: str = "text") -> LineField:
    """Fit to at most ``most`` of the labelled documents.  Tasks measure their lines,
    so no texts are sent to the driver."""
    short_batches(docs.sparkSession)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [line_measures(t) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "measures": [m.tobytes() for m, _ in lines],
                                "lengths": [n.tobytes() for _, n in lines]})

    rows = labelled_rows(docs, labels, label, most, doc_id, text).withColumn("key", F.xxhash64("text"))
    sample = rows.mapInPandas(measure, "key long, label int, measures binary, lengths binary").toPandas().sort_values(["key", "label"])
    lines = [(np.frombuffer(m).reshape(-1, len(RANGES)), np.frombuffer(n))
             for m, n in zip(sample["measures"], sample["lengths"], strict=True)]
    return fit(lines, sample["label"].to_numpy(np.int64))


def with_quality(spark: SparkSession, docs: DataFrame, field: LineField, text: str = "text",
                 into: str = "quality_score") -> DataFrame:
    """``docs`` with the chance that a document is good, from 0 to 1, in ``into``.

    Null and empty texts are scored as one empty line, and repeated rows alike.
    A column named ``into`` is replaced.
    """
    short_batches(spark)
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = [logistic(mean_chances([t or b"" for t in texts.iloc[at:at + 500]], shared.value)[:, None], shared.value.curve)
                  for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn(into, score(F.col(text).cast("binary")))
