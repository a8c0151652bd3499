"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers encode a whole text.  Where a token of each ends at the same byte,
the text is cut into groups: the tokens between two such places spell the same
bytes.  Many of these places are followed by a token with a leading space on both
sides.  They split a text into windows of about a word, and a task aligns each
window, known by the ids in it, only once.

The last tokens of a group are linked.  How often an id of one tokenizer is linked
with one of the other is counted over the whole corpus.  Texts are handled in blocks,
and a block sends only its different links and their numbers to be added up, so a
common pair travels once for each block.

Linked tokens end at the same byte, so one of them spells an end of the other.  The
vocabularies therefore limit how many pairs there are, however large the corpus is, and
every task gets the counts of all pairs while the blocks stay where they are stored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches
from tickframe.session import fresh_dir

#: How byte-level vocabularies split a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block.
BLOCK = 2 << 20
#: Windows that a task remembers before it starts anew.
REMEMBERED = 250_000
#: Ids of both tokenizers are below this.
IDS = 1 << 20
#: Blocks that are stored, and later read, together.  Each takes a few megabytes, and
#: Parquet would otherwise keep a hundred or more of them in a task's memory.
STORED_TOGETHER = 8


class Aligner:
    """Aligns a byte-level vocabulary, given as the text of a rank file, with a
    piece model that writes spaces as U+2581 and unknown bytes as ``<0xHH>``."""

    def __init__(self, ranks: str, model: bytes) -> None:
        known = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            spelled[rank] = token
        piece = self.pieces.id_to_piece
        self.bytes = spelled, [bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
                               for i in range(self.pieces.get_piece_size())]
        self.sizes = tuple(np.array(list(map(len, side)), np.int64) for side in self.bytes)
        self.names = [f"{number}{mark}" for number in range(max(map(len, self.bytes))) for mark in ",|;"]
        self.spaced = tuple(np.array([token.startswith(b" ") for token in side]) for side in self.bytes)
        self.forget()

    def forget(self) -> None:
        """Drop all remembered windows."""
        self.numbers: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)  # links of all windows; where each one's start

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both sides, or none where the pieces change the text; byte
        sequences never do."""
        if text:
            one, two = self.words.encode_ordinary(" " + text), self.pieces.encode(text)
            if b"".join(map(self.bytes[1].__getitem__, two)) == b" " + text.encode():
                return one, two
        return [], []

    def windows(self, one: list[int], two: list[int]) -> list[bytes]:
        """The ids of each window of a text, the second side's raised by ``IDS``."""
        if not one:
            return []
        ids = np.array(one, np.int32), np.array(two, np.int32)
        starts = [np.cumsum(size[own]) - size[own] for size, own in zip(self.sizes, ids, strict=True)]
        spaced = np.zeros(max(int(at[-1]) for at in starts) + 1, bool)
        spaced[starts[0][self.spaced[0][ids[0]]]] = True
        anchors = starts[1][self.spaced[1][ids[1]]]
        anchors = anchors[spaced[anchors]]
        a, b = (np.append(np.searchsorted(at, anchors), len(own)) for at, own in zip(starts, ids, strict=True))
        both = np.empty(len(one) + len(two), np.int32)
        both[np.arange(len(one)) + np.repeat(b[:-1], np.diff(a))] = ids[0]
        both[np.arange(len(two)) + np.repeat(a[1:], np.diff(b))] = ids[1] + IDS
        whole, cuts = both.tobytes(), (4 * (a + b)).tolist()
        return [whole[start:end] for start, end in zip(cuts, cuts[1:], strict=False)]

    def align(self, windows: list[bytes]) -> np.ndarray:
        """The number of each window; new ones are aligned together first."""
        new = [window for window in dict.fromkeys(windows) if window not in self.numbers]
        if new:
            self.numbers.update(zip(new, range(len(self.texts), len(self.texts) + len(new)), strict=True))
            ids = np.frombuffer(b"".join(new), np.int32)
            sides = ids[ids < IDS], ids[ids >= IDS] - IDS
            ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, sides, strict=True)]
            last = []  # whether a group ends with a token
            for end, other in (ends, reversed(ends)):
                also = np.zeros(int(ends[0][-1]) + 1, bool)
                also[other] = True
                last.append(also[end])
            group = [np.cumsum(own) - own for own in last]
            first = [np.append(0, np.flatnonzero(own) + 1) for own in last]
            spelled = np.empty(len(ids), np.int64)
            spelled[np.arange(len(sides[0])) + first[1][group[0]]] = 3 * sides[0] + last[0]
            spelled[np.arange(len(sides[1])) + first[0][group[1] + 1]] = 3 * sides[1] + 2 * last[1]
            texts = list(map(self.names.__getitem__, spelled.tolist()))
            cuts = np.append(0, np.cumsum([len(window) // 4 for window in new]))
            self.texts += ["".join(texts[start:end]) for start, end in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]
            groups = np.append(0, np.cumsum((spelled % 3 == 2)))[cuts]
            self.starts = np.append(self.starts, groups[1:] + len(self.links))
            self.links = np.append(self.links, sides[0][last[0]].astype(np.int64) * IDS + sides[1][last[1]])
        return np.fromiter(map(self.numbers.__getitem__, windows), np.int64, len(windows))


@lru_cache(maxsize=1)
def aligner(ranks: str, model: bytes) -> Aligner:
    """The aligner that all batches of a task share."""
    return Aligner(ranks, model)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, so many at a time."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes)).astype(np.int64)])


def _block(own: Aligner, ids: list, texts: list[str], digest: bool) -> dict:
    """A block's texts as places in its different windows, the links of these as
    places in its different links, and how often each of these occurs."""
    if len(own.texts) > REMEMBERED:
        own.forget()
    sizes, windows = [], []
    for text in texts:
        one, two = own.encode(text)
        found = own.windows(one, two)
        sizes.append((len(one), len(two), len(found)))
        windows += found
    n_a, n_b, n_windows = zip(*sizes, strict=True)
    numbers = own.align(windows)
    spelled = iter(map(own.texts.__getitem__, numbers.tolist()))
    groups = ["".join(islice(spelled, n))[:-1] for n in n_windows]
    if digest:
        groups = [group and hashlib.sha256(group.encode()).hexdigest() for group in groups]
    different, place, times = np.unique(numbers, return_inverse=True, return_counts=True)
    n_links = own.starts[different + 1] - own.starts[different]
    links = own.links[np.repeat(own.starts[different] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())]
    pairs, of = np.unique(links, return_inverse=True)
    return {"ids": ids, "n_a": n_a, "n_b": n_b, "n_windows": n_windows, "groups": groups,
            "windows": place.astype(np.int32).tobytes(), "n_links": n_links.astype(np.int32).tobytes(), "links": of.astype(np.int32).tobytes(),
            "pairs": pairs, "times": np.bincount(of, np.repeat(times, n_links), len(pairs)).astype(np.int64)}


def align_tokenizers(docs: DataFrame, ranks: str, model: bytes, doc_id: str = "doc_id", text: str = "text",
                     digest: bool = False) -> DataFrame:
    """One row for each row of ``docs``: its ``doc_id``, the numbers of tokens
    (``n_a``, ``n_b``), groups and links, and three figures that need the whole corpus.

    ``groups`` lists the ids of each group, as in ``7,8|3;9|4,5``; with ``digest`` it
    is the SHA-256 of that, which keeps the stored blocks small.  A link's count is how
    often the corpus links its two ids; ``count_sum`` adds up the counts of a text's
    links, and ``n_best`` says how many have the highest count of any with the same
    second id.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte,
    have no tokens: zeros and an empty text.  Repeated rows count each time, and other
    columns are left out.
    """
    spark = docs.sparkSession
    short_batches(spark)
    shared = spark.sparkContext.broadcast((ranks, model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(*shared.value)
        ids, texts, size = [], [], 0
        for batch in batches:
            for one, value in zip(batch["id"], batch["text"], strict=True):
                ids.append(one)
                texts.append(value or "")
                size += len(texts[-1])
                if size >= BLOCK:
                    yield pd.DataFrame([_block(own, ids, texts, digest)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([_block(own, ids, texts, digest)])
        own.forget()  # an idle worker keeps no windows

    path = f"{fresh_dir(spark, 'alignment')}/blocks"
    docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(
        align, "ids array<string>, n_a array<long>, n_b array<long>, n_windows array<long>, groups array<string>, "
               "windows binary, n_links binary, links binary, pairs array<long>, times array<long>").write.option(
        "parquet.block.row.count.limit", STORED_TOGETHER).parquet(path)
    blocks = spark.read.parquet(path)

    links = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("of"))
    counts = links.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.times").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair") % IDS))
    found = counts.select("pair", "n", (F.col("n") == highest).alias("best")).toArrow().sort_by("pair")
    corpus = spark.sparkContext.broadcast(tuple(column.to_numpy() for column in found.columns))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counted, is_best = corpus.value
        for batch in batches:
            for row in batch.itertuples(index=False):
                links, n_links, windows = (np.frombuffer(part, np.int32) for part in (row.links, row.n_links, row.windows))
                of_corpus = np.searchsorted(pairs, np.asarray(row.pairs, np.int64))[links]
                n, best, count = (_sums(_sums(of, n_links)[windows], row.n_windows) for of in (
                    np.ones_like(links), is_best[of_corpus], counted[of_corpus]))
                yield pd.DataFrame({"id": row.ids, "n_a": row.n_a, "n_b": row.n_b, "n_groups": n, "n_links": n, "n_best": best,
                                    "count_sum": count, "groups": row.groups})

    return blocks.drop("times").mapInPandas(
        settle, "id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string").select(
        F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
