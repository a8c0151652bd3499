"""Removal of long passages that occur more than once in a corpus.

A byte goes when it is covered by a string of ``length`` bytes that also starts
somewhere else, in the same text or in another.  Passages can be measured in words
too; then the same search runs over texts in which each word is a digest of eight
bytes.

Comparing every suffix of a corpus with every other isn't needed.  Each window
of ``length`` bytes has an anchor, the place of the smallest hash in its first
part.  Equal windows have equal anchors, so windows are handled in units that
share one: about one unit for every 128 bytes.  Most units are settled by
counting digests: a unit whose anchor is followed by text found nowhere else has
no repeats, and a unit that occurs twice as a whole is all repeats.  What is left
are the ends of repeated passages.

These are compared exactly, by suffix arrays.  Units with the same text at their
anchor meet in one task.  Each batch gets a suffix array, is looked up in the
arrays of earlier batches for suffixes that agree in ``length`` bytes, and is
then kept; two arrays of like size are merged into one, so there are only
logarithmically many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches
from tickframe.session import materialize

#: Bytes of text that are worked on at once.
CHUNK = 1 << 21
UNIT = "key long, unit_one long, unit_two long, one long, two long, place long"


def reach_of(length: int) -> int:
    """A window's anchor lies within so many bytes from its start: a power of two
    that leaves at least a third of the window behind it."""
    return min(512, 1 << (2 * length // 3).bit_length() - 1)


def anchored_units(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, anchor)``: runs of window starts that share an anchor."""
    windows = len(text) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    eights = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,))
    least = (eights * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)
    step, reach = 1, reach_of(length)
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchors = (least[:windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return first, np.append(first[1:], windows) - 1, anchors[first]


def _units(texts: DataFrame, length: int, code: Callable[[bytes], bytes]) -> DataFrame:
    """One row for each unit of each text as ``code`` writes it: a digest of the bytes after its
    anchor that all its windows hold; a digest of all its bytes; and its place,
    made of first start, anchor and last start."""
    held = length - reach_of(length) + 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for one, two, text in zip(batch["one"], batch["two"], map(code, batch["text"]), strict=True):
                whole = np.frombuffer(text, np.uint8)
                for at in range(0, len(text) - length + 1, CHUNK):
                    view = memoryview(text)[at:at + CHUNK + length - 1]
                    for first, last, anchor in zip(*(x.tolist() for x in anchored_units(whole[at:at + len(view)], length)), strict=True):
                        key = xxhash.xxh3_64_intdigest(view[anchor:anchor + held])
                        unit = xxhash.xxh3_128_intdigest(view[first:last + length])
                        rows.append((key, unit >> 64, unit & 0xFFFFFFFFFFFFFFFF, one & 0xFFFFFFFFFFFFFFFF, two & 0xFFFFFFFFFFFFFFFF,
                                     at + first << 20 | anchor - first << 10 | last - first))
                if len(rows) > 100_000:
                    yield _signed(rows)
                    rows = []
            yield _signed(rows)

    return texts.mapInPandas(find, UNIT)


def _signed(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(np.array(rows, np.uint64).reshape(-1, 6).view(np.int64),
                        columns=[c.split()[0] for c in UNIT.split(", ")])


class SuffixArrays:
    """Suffixes in arrays of geometrically growing size.

    An array is sorted by the suffixes' first eight bytes and then by a digest
    of their first ``length`` bytes, so those that agree in all of them are
    neighbours.  Every suffix has a number that says whose it is.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Add a batch; the owners, old and new, whose suffixes it repeats."""
        order = np.argsort(suffixes, kind="stable")
        suffixes, owners = suffixes[order], owners[order]
        same = suffixes[1:] == suffixes[:-1]
        found = [owners[1:][same], owners[:-1][same]]
        distinct = np.append(True, ~same)[:len(suffixes)]
        suffixes, owners = suffixes[distinct], owners[distinct]
        for level, numbers in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            met = level[at] == suffixes
            found += [owners[met], numbers[at[met]]]
        if len(suffixes):
            self.levels.append((suffixes, owners))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            at = np.searchsorted(b, a)
            self.levels.append((np.insert(b, at, a), np.insert(y, at, x)))
        return np.unique(np.concatenate(found))


def digests(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of many parts of a text: polynomials in wrapping arithmetic, taken
    from running sums."""
    letters = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    n = len(text)
    down, up = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b)])) for b in (inverse, base))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[text] * down[:n])])
    return (sums[ends] - sums[starts]) * up[starts]


def suffix_keys(text: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``text``, its first eight bytes and a digest of it all."""
    windows = len(text) - length + 1
    keys = np.zeros((windows, 17), np.uint8)
    keys[:, :8] = np.lib.stride_tricks.sliding_window_view(text, 8)[:windows]
    keys[:, 8:16] = digests(text, np.arange(windows), np.arange(length, len(text) + 1)).astype(">u8").view(np.uint8).reshape(-1, 8)
    keys[:, 16] = 1  # a last byte that isn't zero keeps all others in comparisons
    return keys.view("S17").ravel()


def _compared(parts: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows among units that met."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays, texts, key = SuffixArrays(), np.zeros((0, 3), np.int64), None
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                keys = part["meeting"].to_numpy()
                if len(keys) and keys[0] != key:  # no suffix before can agree with one from here on
                    arrays, texts = SuffixArrays(), texts[:0]
                key = keys[-1]
                sizes = part["snippet"].map(len).to_numpy()
                windows = sizes - length + 1
                ends = np.cumsum(sizes)
                inside = np.repeat(ends - sizes - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                found = suffix_keys(np.frombuffer(b"".join(part["snippet"]), np.uint8), length)[inside]
                numbers = np.repeat(np.arange(len(part)) + len(texts), windows) << 20 | inside - np.repeat(ends - sizes, windows)
                texts = np.concatenate([texts, part[["one", "two", "start"]].to_numpy(np.int64)])
                repeated = arrays.add(found, numbers)
                runs = np.flatnonzero(np.diff(repeated, prepend=-2) != 1)
                if len(runs):
                    first, last = repeated[runs], repeated[np.append(runs[1:], len(repeated)) - 1]
                    owner = texts[first >> 20]
                    begin = owner[:, 2] + (first & 0xFFFFF)
                    yield pd.DataFrame({"one": owner[:, 0], "two": owner[:, 1], "start": begin, "end": begin + last - first + length})

    return parts.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(
        compare, "one long, two long, start long, end long")


def _members(units: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The ``units`` whose ``keys`` are among those of ``groups``, which say in ``n`` how
    many units they have.

    A group with over a thousandth of these units is dealt to several tasks.  There
    are fewer than a thousand such groups, so their keys can be sent everywhere.
    """
    total = groups.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * 1000 / total)
    large = groups.where(parts > 1).select(*keys, parts.alias("_parts"))
    dealt = groups.select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"))
    part = F.pmod(F.xxhash64("one", "two", "place"), F.coalesce("_parts", F.lit(1)))
    return units.join(F.broadcast(large), keys, "left").withColumn("_part", part).join(dealt, [*keys, "_part"]).drop("_part", "_parts")


def repeated_spans(texts: DataFrame, length: int = 400, group_rows: int = 20_000, *,
                   code: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """``(one, two, start, end)``: byte spans whose every byte is repeated.

    ``texts`` has the binary column ``text`` and its 128-bit digest in ``one``
    and ``two``; equal texts share their spans, which may overlap.  Where more
    than ``group_rows`` different units have the same text at their anchor,
    windows that start at different distances from it are compared apart.

    With ``code`` the search runs over what it makes of each text.  It is called where
    texts are read: as a step of its own it would take a second Python process in every task.
    """
    short_batches(texts.sparkSession)
    reach = reach_of(length)
    units = _units(texts, length, code)
    busy = materialize(units.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    live = materialize(_members(units, busy, ["key"]))
    first, before, more = F.expr("place >> 20"), F.expr("(place >> 10) & 1023"), F.expr("place & 1023")
    same = ["key", "unit_one", "unit_two"]
    distinct = materialize(live.groupBy(*same).agg(
        F.count("*").alias("n"), F.min(F.struct("one", "two", "place")).alias("at")))
    whole = _members(live, distinct.where("n > 1").select(*same, "n"), same).select(
        "one", "two", first.alias("start"), (first + more + length).alias("end"))

    mixed = distinct.groupBy("key").agg(F.count("*").alias("units")).where("units > 1")
    wanted = distinct.join(mixed, "key").select(
        "key", "at.*", F.least(F.ceil(F.col("units") / group_rows), F.lit(reach)).alias("parts"))
    by_text = wanted.groupBy("one", "two").agg(
        F.collect_list("key").alias("keys"), F.collect_list("place").alias("places"), F.collect_list("parts").alias("parts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, two, text, *lists in batch.itertuples(index=False):
                rows, text = [], code(text)
                for key, place, parts in zip(*lists, strict=True):
                    begin, ahead, last = int(place) >> 20, int(place) >> 10 & 1023, int(place) & 1023
                    width = -(-reach // int(parts))  # distances from the anchor that stay together
                    near, far = ahead - last, ahead
                    for part in range(near // width, far // width + 1):
                        start = begin + ahead - min(far, part * width + width - 1)
                        end = begin + ahead - max(near, part * width) + length
                        rows.append((key, part, one, two, start, text[start:end]))
                yield pd.DataFrame(rows, columns=["key", "part", "one", "two", "start", "snippet"])

    snippets = texts.join(by_text, ["one", "two"]).select("one", "two", "text", "keys", "places", "parts").mapInPandas(
        cut, "key long, part int, one long, two long, start long, snippet binary").distinct()
    ends = _compared(snippets.withColumn("meeting", F.xxhash64("key", "part")), length)
    return whole.unionByName(ends)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end; white space is between them."""
    inside = np.concatenate([[False], np.frombuffer(text, np.uint8) > 32, [False]])
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])


def repeated_words(texts: DataFrame, words: int) -> DataFrame:
    """Like ``repeated_spans`` for runs of ``words`` words, which may be set apart
    by other white space; ``start`` and ``end`` are numbers of words."""

    def code(text: bytes) -> bytes:
        return digests(np.frombuffer(text, np.uint8), *word_bounds(text)).tobytes()

    whole = repeated_spans(texts, 8 * words, code=code).select(
        "one", "two", F.expr("(start + 7) div 8").alias("start"), F.expr("end div 8").alias("end"))
    return whole.where(F.col("end") - F.col("start") >= words)


def without_repeats(docs: DataFrame, text: str = "text", length: int | None = 400, into: str = "repeats",
                    words: int | None = None) -> DataFrame:
    """``docs`` with the struct ``into`` of ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept``, the UTF-8 bytes of the text that aren't repeated.

    All occurrences of a repeated string go, also the first.  A null text counts
    as empty; a text shorter than ``length`` keeps all bytes; of equal longer
    texts and repeated rows nothing is kept.  With ``words``, repeated runs of so
    many words go too, however short they are, with the white space after them; with
    ``length`` None only these are searched for.
    A column named ``into`` is replaced, and other columns stay as they are.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(bytearray()))
    one, two = F.xxhash64(content), F.xxhash64(F.lit(1), content)
    least = min(([] if length is None else [length]) + ([] if words is None else [2 * words - 1]))
    texts = docs.where(F.octet_length(text) >= least).select(one.alias("one"), two.alias("two"), content.alias("text"))
    searches = []
    if length is not None:
        searches.append(repeated_spans(texts.where(F.octet_length("text") >= length), length).withColumn("by_word", F.lit(False)))
    if words is not None:
        searches.append(repeated_words(texts, words).withColumn("by_word", F.lit(True)))
    found = reduce(DataFrame.unionByName, searches)
    span = F.shiftleft("start", 32).bitwiseOR(F.col("end"))
    spans = materialize(found.groupBy("one", "two").agg(
        F.collect_set(F.when(~F.col("by_word"), span)).alias("_spans"), F.collect_set(F.when(F.col("by_word"), span)).alias("_runs")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, spans: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_kept(text, _with_runs(text, *found)) for text, *found in zip(texts, spans, runs, strict=True)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    # Spark would run it a second time, in another Python process, for a filter on its result.
    keep = keep.asNondeterministic()
    marked = docs.withColumns({"_one": one, "_two": two}).join(
        spans.withColumnsRenamed({"one": "_one", "two": "_two"}), ["_one", "_two"], "left")
    return marked.withColumn(into, keep(content, "_spans", "_runs")).drop("_one", "_two", "_spans", "_runs")


def _with_runs(text: bytes, spans: np.ndarray | None, runs: np.ndarray | None) -> np.ndarray | None:
    """Spans of bytes, with those of runs of words up to the next word."""
    if runs is None or not len(runs):
        return spans
    starts = np.append(word_bounds(text)[0], len(text))
    starts[0] = 0
    return np.concatenate([spans, starts[runs >> 32] << 32 | starts[runs & 0xFFFFFFFF]]).astype(np.int64)


def _kept(text: bytes, spans: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """A text's size, removed bytes and maximal removed runs, and the rest."""
    kept, runs, end = [], 0, -1
    for span in () if spans is None else np.sort(spans).tolist():
        start, until = span >> 32, span & 0xFFFFFFFF
        if start > end:
            kept.append(text[max(end, 0):start])
            runs += 1
        end = max(end, until)
    rest = b"".join([*kept, text[max(end, 0):]])
    return len(text), len(text) - len(rest), runs, rest
