"""Byte-pair encoding of whole documents by speculating and verifying.

Splitting a word greedily into the longest known tokens is cheap and often
gives what the merge rules give.  It does exactly when every two neighbouring
tokens would also come out as these two tokens if they stood alone, so all
neighbours of a batch are looked up at once and only the words with a failing
pair go through the merge rules step by step.  Every distinct word of a task is
encoded once.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.batches import short_batches

#: Ends the last token of a word.
WORD_END = "</w>"
#: Distinct words and token pairs that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Words that are their own byte letters.
PRINTABLE = regex.compile("[!-~]*").fullmatch
#: Letters that are lower-cased alike everywhere and have no combining forms.
LATIN = regex.compile("[\\x00-\u024f]*").fullmatch


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it is printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = count(256)
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _matcher(ids: dict[str, int]) -> ahocorasick.Automaton:
    """Finds the longest token at every place of words that end in line feeds.

    A match is twice the token's id, and one more where it ends a word.  A line
    feed that no token takes in is -1.
    """
    tokens = ahocorasick.Automaton()
    for token, i in ids.items():
        ends = token.endswith(WORD_END)
        tokens.add_word(token.removesuffix(WORD_END) + "\n" * ends, 2 * i + ends)
    tokens.add_word("\n", -1)
    tokens.make_automaton()
    return tokens


class WordEncoder:
    """Encodes with a byte-level vocabulary that marks the ends of words.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file whose first
    pre-tokeniser is a split pattern.
    """

    def __init__(self, vocabulary: str) -> None:
        parts = json.loads(vocabulary)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        self.longest = _matcher(self.ids)
        self.merge_word = Tokenizer.from_str(vocabulary).model.tokenize
        inner = {**parts["model"], "end_of_word_suffix": None}
        self.merge_inner = Tokenizer.from_str(json.dumps({**parts, "added_tokens": [], "model": inner})).model.tokenize
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        bare = {**parts, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.normalise = Tokenizer.from_str(json.dumps(bare)).normalizer.normalize_str
        self.lowers = [n["type"] for n in parts["normalizer"].get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special))})").split
        self.letters = _byte_letters()
        self.fits: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all remembered words."""
        self.words: dict[str, int] = defaultdict(count().__next__)
        self.flat = np.zeros(0, np.int32)  # ids of all words; each word's own are a slice
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, word: str) -> list[int]:
        """The ids of letters, in byte letters, by the merge rules."""
        whole = word.endswith(WORD_END)
        return [t.id for t in (self.merge_word(word.removesuffix(WORD_END)) if whole else self.merge_inner(word))]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, with the start and size of each word's slice."""
        spelled = [w if PRINTABLE(w) else "".join(self.letters[b] for b in w.encode()) for w in words]
        matches = np.fromiter(map(itemgetter(1), self.longest.iter_long("\n".join(spelled) + "\n")), np.int64)
        flat, ends = matches >> 1, np.flatnonzero(matches & 1)
        starts = np.append(0, ends[:-1] + 1)
        following = np.append(flat[1:], -1)
        following[ends] = -1  # a word's last token is tested with its left neighbour
        tested = np.ones(len(flat), bool)
        tested[ends[ends > starts]] = False
        pairs, place = np.unique(flat[tested] << 20 | (following[tested] + 1), return_inverse=True)
        good = flat >= 0
        good[tested] = np.fromiter(map(self._fits, pairs.tolist()), bool, len(pairs))[place]
        sizes = ends - starts + 1
        failing = np.flatnonzero(~np.logical_and.reduceat(good, starts))
        merged = [self.merge(spelled[i] + WORD_END) for i in failing]
        sizes[failing] = list(map(len, merged))
        starts[failing] = len(flat) + np.cumsum(sizes[failing]) - sizes[failing]
        return np.append(flat, np.fromiter(chain.from_iterable(merged), np.int64)), starts, sizes

    def _fits(self, pair: int) -> bool:
        """Whether two tokens, or one alone, come out of the merge rules as they are."""
        if (known := self.fits.get(pair)) is None:
            ids = [pair >> 20] + ([(pair & 0xFFFFF) - 1] if pair & 0xFFFFF else [])
            known = self.fits[pair] = self.merge("".join(self.tokens[i] for i in ids)) == ids
        return known

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, as int32; none for a null or empty text."""
        if len(self.words) > REMEMBERED:
            self.forget()
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        before, number = len(self.words), self.words.__getitem__
        spelled = []
        for text in texts:
            places = [np.zeros(0, np.int64)]
            for part in self.split_special(text or ""):
                if part in self.special:
                    places.append(np.array([-self.special[part]]))
                elif part:
                    words = self.split(part.lower() if self.lowers and LATIN(part) else self.normalise(part))
                    places.append(np.fromiter(map(number, words), np.int64, len(words)))
            spelled.append(np.concatenate(places))
        if len(self.words) > before:
            flat, starts, sizes = self.encode_words(list(islice(self.words, before, None)))
            self.starts = np.append(self.starts, starts + len(self.flat))
            self.sizes = np.append(self.sizes, sizes)
            self.flat = np.append(self.flat, flat.astype(np.int32))
        return [self._joined(places) for places in spelled]

    def _joined(self, places: np.ndarray) -> np.ndarray:
        special = places < 0
        if special.all():
            return (-places).astype(np.int32)
        known = np.where(special, 0, places)
        sizes = np.where(special, 1, self.sizes[known])
        ends = np.cumsum(sizes)
        ids = self.flat.take(np.arange(ends[-1]) + np.repeat(self.starts[known] - ends + sizes, sizes), mode="clip")
        ids[ends[special] - 1] = -places[special]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own text joined by single spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder that all batches of a task share."""
    return WordEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, to be handed to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The token ids of a text column, as little-endian unsigned numbers of four
    bytes each in one binary value; empty for a null text or one without words."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = encoder(shared.value)
        try:
            for texts in batches:
                yield pd.Series([own.astype("<u4").tobytes() for own in words.encode(texts)], dtype=object)
        finally:
            words.forget()  # an idle worker keeps no words

    return ids(text)


def decoded(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of such a binary value; empty for null or no ids."""
    short_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        decode = encoder(shared.value).decode
        return pd.Series([decode(np.frombuffer(row or b"", "<u4").tolist()) for row in rows], dtype=object)

    return text(ids)
