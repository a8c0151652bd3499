"""Near-duplicate documents by SimHash, found with vantage-point trees.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in few bits.  Hamming distance is a metric, so a vantage
point ``v`` divides fingerprints into those within a radius ``r`` of it and
those beyond, and two fingerprints at most ``k`` bits apart can only lie on
different sides when the inner one is more than ``r - k`` from ``v``.  Sending
just these boundary fingerprints to the outer side as well makes every such
pair meet in a leaf.

A tree grown on a bounded sample deals all distinct fingerprints out to shards;
the sample only decides how even the shards are.  Inside a shard the same
division continues until the rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches
from tickframe.llm.components import connected_components, smallest_linked
from tickframe.session import materialize

#: Fingerprints compared bit by bit once a branch is this small.
LEAF = 1024


def shingle_fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a UTF-8 text as an unsigned number.

    ASCII letters are lower-cased and words are separated by ASCII white
    space.  A text shorter than one shingle is a single shingle; a text without
    words, or none, has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words)), strict=False) if len(found) > words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with its SimHash as the signed 64-bit column ``simhash``."""
    short_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([shingle_fingerprint(t, words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return docs.withColumn("simhash", simhash(F.col(text).cast("binary")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words: int = 3, max_bits: int = 2, shard_rows: int = 32_768,
                          sample_rows: int = 16_384) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, directly or through others; ``component_id`` is the smallest id
    reachable.  Equal texts, repeated rows and texts without words (fingerprint
    0) are linked like any others.  A row without an id keeps its null id and
    never names a component; a component of such rows alone is named null.

    ``shard_rows`` is the number of distinct fingerprints a task should hold
    and ``sample_rows`` bounds the sample that the tree is grown on.
    """
    prints = materialize(with_fingerprint(docs, text, words)
                         .select(F.col(doc_id).alias("doc_id"), "simhash"))
    classes = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(_close_prints(classes, max_bits, shard_rows, sample_rows))
    named = linked.join(classes, linked.node == classes.simhash).groupBy("component").agg(
        F.min("first_id").alias("component_id"))
    groups = classes.join(
        linked.join(named, "component").select(F.col("node").alias("simhash"), "component_id"),
        "simhash", "left").select("simhash", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def _close_prints(classes: DataFrame, max_bits: int, shard_rows: int, sample_rows: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits."""
    total = classes.count()
    tree = 0
    if total > shard_rows:
        share = min(1 / 8, sample_rows / total)
        sample = [row[0] for row in classes.select("simhash").where(
            F.pmod(F.xxhash64("simhash"), F.lit(1 << 30)) < int(share * (1 << 30))).collect()]
        tree = grow(np.array(sample, np.int64).view(np.uint64), max_bits, max(64, int(shard_rows * share)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["simhash"].to_numpy()
            for shard, members in shards(tree, prints.view(np.uint64), max_bits):
                yield pd.DataFrame({"shard": shard, "simhash": prints[members]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(shard["simhash"].to_numpy())
        first = smallest_linked(len(prints), *close_pairs(prints.view(np.uint64), max_bits))
        more = first != np.arange(len(prints))
        return pd.DataFrame({"a": prints[more], "b": prints[first[more]]})

    return classes.select("simhash").mapInPandas(deal, "shard long, simhash long").groupBy(
        "shard").applyInPandas(link, "a long, b long")


def divide(prints: np.ndarray, max_bits: int, seed: int) -> tuple | None:
    """The vantage point and radius that leave the smallest larger side, of a
    few tried; None when no side would be clearly smaller than the whole."""
    best = None
    for vantage in np.random.default_rng(seed).choice(prints, 6):
        far = np.bitwise_count(prints ^ vantage)
        for radius in {int(np.median(far)), int(np.median(far)) - 1, int(far.mean())}:
            larger = max(np.count_nonzero(far <= radius), np.count_nonzero(far > radius - max_bits))
            if best is None or larger < best[0]:
                best = larger, vantage, radius
    return best[1:] if best and best[0] < 0.9 * len(prints) else None


def sides(prints: np.ndarray, vantage: np.uint64, radius: int, max_bits: int) -> tuple:
    """Places of the fingerprints on the inner and on the outer side; those
    near the boundary from inside are on both."""
    far = np.bitwise_count(prints ^ np.uint64(vantage)).astype(np.int16)
    return np.flatnonzero(far <= radius), np.flatnonzero(far > radius - max_bits)


def grow(sample: np.ndarray, max_bits: int, leaf_rows: int) -> tuple | int:
    """A tree of ``(vantage, radius, inner, outer)`` with numbered leaves."""
    leaves = iter(range(1 << 40))

    def branch(prints: np.ndarray) -> tuple | int:
        cut = divide(prints, max_bits, len(prints)) if len(prints) > leaf_rows else None
        if cut is None:
            return next(leaves)
        inner, outer = sides(prints, *cut, max_bits)
        return int(cut[0]), cut[1], branch(prints[inner]), branch(prints[outer])

    return branch(sample)


def shards(tree: tuple | int, prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that each fingerprint belongs to, as places by leaf."""
    todo = [(tree, np.arange(len(prints)))]
    while todo:
        node, members = todo.pop()
        if isinstance(node, int):
            yield node, members
        elif len(members):
            inner, outer = sides(prints[members], node[0], node[1], max_bits)
            todo += [(node[2], members[inner]), (node[3], members[outer])]


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within ``max_bits`` bits; a pair can come twice."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    todo = [np.arange(len(prints))]
    while todo:
        members = todo.pop()
        cut = divide(prints[members], max_bits, len(members)) if len(members) > LEAF else None
        if cut is not None:
            todo += [members[side] for side in sides(prints[members], *cut, max_bits)]
            continue
        own = prints[members]
        for start in range(0, len(own), LEAF):
            far = np.bitwise_count(own[start:start + LEAF, None] ^ own[None, start:])
            i, j = np.nonzero(far <= max_bits)
            left.append(members[start + i[i < j]])
            right.append(members[start + j[i < j]])
    return np.concatenate(left), np.concatenate(right)
