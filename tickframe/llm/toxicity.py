"""Toxicity of documents, also where offensive words are disguised.

A disguised word is taken as a plain one sent over a noisy channel: letters may
have become digits or signs (``1d10t``), been repeated (``stuuupid``) or been set
apart (``l o s e r``).  Each such word is a lattice of the letters it may stand
for.  The likeliest path is found by the Viterbi algorithm under a language model
of letters, counted over the whole corpus.

The text and its restored words are then searched for letter sequences that
labelled toxic documents have far more often than others.  How often a text has a
sequence counts too: one that others have now and then may fill toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import InitVar, dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches
from tickframe.llm.labelled import fit_logistic, labelled_rows
from tickframe.session import materialize

#: So many of a corpus's letters are told apart by the language model; all rarer ones count as one.
MOST_LETTERS = 150
#: Letters that digits and signs commonly stand for, Latin ones and then others.
DISGUISES = {"0": "o\u043e\u03bf", "1": "il\u0142", "3": "e\u0437", "4": "a\u0447", "5": "s", "7": "t", "8": "b\u0432", "9": "g",
             "@": "a\u0430\u03b1", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Disguises that may also be punctuation before and after a word.
BEFORE, AFTER = "(|", "!|"
#: Costs in nats of a disguised letter and of dropping a repeated one.
DISGUISED, REPEATED = 1.0, 1.0
#: Other punctuation around a word.
AROUND = ".,;:?)[]{}\"'*#%&-_"

LETTER, SIGN = r"[^\W\d_]", f"[{re.escape(''.join(DISGUISES))}]"
HAS_LETTER, HAS_SIGN = re.compile(LETTER).search, re.compile(SIGN).search
#: Letters that are set apart or repeated.
SPREAD = re.compile(rf"{LETTER}[.*_-]{LETTER}|({LETTER})\1").search
SPACED = re.compile(r"(?<!\S)[^\s.,;](?: [^\s.,;]){2,}(?!\S)")
#: What isn't part of a word.
BETWEEN = re.compile(r"[\W\d_]+")
#: Lengths of the letter sequences that are searched for, with the space before a word.
SEQUENCES = (4, 5, 6, 7)
#: Having a sequence at least so many times is evidence of its own.
TIMES = (1, 2, 3, 5)
#: Characters that a task counts at once, and different sequences that it counts before passing them on.
AT_ONCE, HELD = 1 << 20, 100_000


def _summed(docs: DataFrame, text: str, code: np.ndarray | None, size: int, width: int) -> pd.Series:
    """How often each run of ``width`` characters occurs in all texts, where
    ``code`` gives each character's place among ``size``.

    A task adds up its own texts and passes on at most one row for each run, so
    what reaches the driver is bounded by the alphabet.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size ** width, np.int64)
        for batch in batches:
            texts = "  ".join(["", *(t for t in batch["text"] if t), ""]).lower()
            for at in range(0, len(texts) - width + 1, AT_ONCE):
                own = np.frombuffer(texts[at:at + AT_ONCE + width - 1].encode("utf-32-le", "replace"), "<u4")
                own = (own if code is None else code[own]).astype(np.int64)
                runs = own[:len(own) - width + 1]
                for k in range(1, width):
                    runs = runs * size + own[k:len(own) - width + 1 + k]
                total += np.bincount(runs, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"run": seen, "n": total[seen]})

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "run long, n long").groupBy("run").agg(
        F.sum("n").alias("n")).toPandas().set_index("run")["n"]


def letter_counts(docs: DataFrame, text: str = "text") -> tuple[str, np.ndarray]:
    """The commonest letters of all texts, and how often each follows each two
    others, as an array of three dimensions.  Place 0 is the edge of a word, and
    the last place is any other letter."""
    short_batches(docs.sparkSession)
    seen = _summed(docs, text, None, 0x110000, 1)
    seen = seen[[chr(c).isalpha() for c in seen.index]].reset_index().sort_values(["n", "run"], ascending=[False, True])["run"]
    letters = "".join(map(chr, seen[:MOST_LETTERS]))
    size = len(letters) + 2
    code = np.zeros(0x110000, np.uint8)
    code[seen.to_numpy(np.int64)] = size - 1
    code[[ord(c) for c in letters]] = np.arange(1, size - 1)
    found = _summed(docs, text, code, size, 3)
    counts = np.zeros(size ** 3)
    counts[found.index.to_numpy(np.int64)] = found.to_numpy(np.float64)
    return letters, counts.reshape(size, size, size)


def may_be_disguised(word: str) -> bool:
    """Whether a word has letters and signs, or letters set apart or repeated."""
    return bool(HAS_SIGN(word) and HAS_LETTER(word) or SPREAD(word))


@dataclass
class Restorer:
    """Turns disguised words back, given ``letter_counts``."""

    letters: str
    counts: InitVar[np.ndarray]
    known: dict[str, str] = field(default_factory=dict)

    def __post_init__(self, counts: np.ndarray) -> None:
        """Keep the nats of each letter after two others, smoothed by shorter contexts.
        Tasks get these and not the counts, which take several times the memory."""
        one = counts.sum(axis=(0, 1)) + 1
        two = counts.sum(axis=0) + 5 * one / one.sum()
        three = counts + 5 * two / two.sum(axis=1, keepdims=True)
        self.costs = -np.log(three / three.sum(axis=2, keepdims=True)).astype(np.float32)

    @cached_property
    def places(self) -> dict[str, int]:
        return {letter: place for place, letter in enumerate(self.letters, 1)}

    def restore(self, word: str) -> str:
        """The likeliest plain words behind a lower-case word, with and without its
        repeated letters."""
        if (plain := self.known.get(word)) is None:
            if len(self.known) > 200_000:
                self.known.clear()
            bare = word.strip(AROUND)
            repeats = any(a == b for a, b in zip(bare, bare[1:], strict=False) if a in DISGUISES)
            forms = {self._decode(bare, True), *([self._decode(bare, False)] if repeats else [])} if may_be_disguised(bare) else {word}
            plain = self.known[word] = " ".join(sorted(forms))
        return plain

    def _decode(self, word: str, shorten: bool) -> str:
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        last, other = "", len(self.letters) + 1
        start, end = len(word) - len(word.lstrip(BEFORE)), len(word.rstrip(AFTER))
        for at, sign in enumerate(word):
            letters = [(sign, 0.0)] if sign.isalpha() else [(c, DISGUISED) for c in DISGUISES.get(sign, "")]
            if not letters:
                continue  # a separator
            around = at < start or at >= end
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, path) in paths.items():
                steps = [((b, c), cost + more + float(self.costs[a, b, c]), (path, letter))
                         for letter, more in letters for c in (self.places.get(letter, other),)]
                if around or shorten and sign == last:
                    steps.append(((a, b), cost + (DISGUISED if around else REPEATED), path))
                for state, total, way in steps:
                    if state not in after or total < after[state][0]:
                        after[state] = total, way
            paths, last = after, sign
        _, path = min(((cost + self.costs[a, b, 0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])
        out = []
        while path:
            path, letter = path
            out.append(letter)
        return "".join(reversed(out))

    def plain(self, text: str) -> tuple[str, str]:
        """The lower-case words of a text, each after one space, as they stand and
        with disguised ones restored."""
        text = text.lower()
        runs = [self._decode(run.replace(" ", ""), True) for run in SPACED.findall(text)]
        return BETWEEN.sub(" ", " " + text), BETWEEN.sub(" ", " ".join(["", *map(self.restore, text.split()), *runs]))


def automaton(letters: Iterable[str]) -> ahocorasick.Automaton | None:
    """Finds all of the given sequences in one pass."""
    found = ahocorasick.Automaton()
    for sequence in letters:
        found.add_word(sequence, sequence)
    found.make_automaton()
    return found if len(found) else None


def occurrences(search: ahocorasick.Automaton | None, plain: tuple[str, str]) -> Counter[str]:
    """How often each sequence occurs in a text as it stands or restored, whichever is more."""
    as_is, restored = (Counter(letters for _, letters in search.iter(t)) if search else Counter() for t in plain)
    return as_is | restored


def reached(counts: Counter[str]) -> list[tuple[str, int]]:
    """Every sequence with each of ``TIMES`` that its count reaches."""
    return [(letters, times) for letters, n in counts.items() for times in TIMES if n >= times]


@dataclass
class SequenceFinder:
    """Letter sequences, each with the times that a text must have it."""

    sequences: list[tuple[str, int]]

    @cached_property
    def search(self) -> ahocorasick.Automaton | None:
        return automaton({letters for letters, _ in self.sequences})

    @cached_property
    def numbers(self) -> dict[tuple[str, int], int]:
        return {sequence: number for number, sequence in enumerate(self.sequences)}

    def found(self, plain: tuple[str, str]) -> list[int]:
        """Numbers of the sequences that a text has often enough."""
        return [self.numbers[sequence] for sequence in reached(occurrences(self.search, plain)) if sequence in self.numbers]


@dataclass
class ToxicityModel:
    """The sequences that tell toxic texts and their weights; the last weight is
    the constant."""

    restorer: Restorer
    finder: SequenceFinder
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic."""
        sums = [self.weights[self.finder.found(self.restorer.plain(t or ""))].sum() for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + self.weights[-1], -30, 30)))


def sequences(plain: str) -> Counter[str]:
    """How often a text has each letter sequence, inside words or at their start."""
    counts = Counter(plain[i:i + n] for n in SEQUENCES for i in range(len(plain) - n + 1))
    return Counter({letters: n for letters, n in counts.items() if " " not in letters[1:]})


def sketch(text: bytes, size: int = 64) -> np.ndarray:
    """The least of each of ``size`` hashes over all strings of eight bytes.  The
    share of places where two texts agree is about that of their common strings."""
    padded = np.frombuffer(text.ljust(8), np.uint8)
    mixed = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    mixed ^= mixed >> np.uint64(32)
    odd = np.random.default_rng(3).integers(1 << 63, size=size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.array([(mixed * factor).min() for factor in odd])


def without_copies(sketches: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Whether each text is the first of those that share over half of their strings
    and have the same label."""
    chosen = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        kept, n = np.zeros_like(sketches), 0
        for row in np.flatnonzero(labels == label):
            if not n or (kept[:n] == sketches[row]).mean(axis=1).max() <= .5:
                kept[n], n, chosen[row] = sketches[row], n + 1, True
    return chosen


def _tallied(plain: DataFrame, count: Callable[[], Callable[[tuple[str, str]], Counter[str]]],
             fewest: int = 1) -> Counter[tuple[str, int]]:
    """In how many texts, ``fewest`` or more, each sequence reaches each of ``TIMES``.
    ``count`` makes a task's function from a text to the counts of its sequences."""

    def rows(total: Counter[tuple[str, int]]) -> pd.DataFrame:
        return pd.DataFrame([(*sequence, n) for sequence, n in total.items()], columns=["letters", "times", "n"])

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, counts = Counter(), count()
        for batch in batches:
            for text in zip(batch["as_is"], batch["restored"], strict=True):
                total.update(reached(counts(text)))
                if len(total) >= HELD:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    summed = plain.mapInPandas(tally, "letters string, times int, n long").groupBy("letters", "times").agg(F.sum("n").alias("n"))
    return Counter({(letters, times): n for letters, times, n in summed.where(F.col("n") >= fewest).toPandas().itertuples(index=False)})


def fit(plain: DataFrame, restorer: Restorer, toxic_share: float, prior: float = 10, least: float = 2.0,
        most: int = 1000) -> ToxicityModel:
    """Fit to the texts ``as_is`` and ``restored``, labelled 1 (toxic) or 0.

    Having a sequence a number of times is of use when it moves the odds of toxic
    by at least ``least`` nats, where ``prior`` documents at the usual odds are
    added to those that have it so often.  The ``most`` telling ones are weighed together by a logistic
    regression.  Without texts of both kinds every score is 0.5.

    Texts stay in their tasks.  The driver gets the sequences that enough toxic texts
    have, and the numbers of the telling ones in each text.
    """
    if not 0 < toxic_share < 1:
        return ToxicityModel(restorer, SequenceFinder([]), np.zeros(1))

    def weight(toxic: int, clean: int) -> float:
        share = (toxic + prior * toxic_share) / (toxic + clean + prior)
        return np.log(share / (1 - share)) - np.log(toxic_share / (1 - toxic_share))

    toxic = _tallied(plain.where("label = 1"), lambda: lambda text: sequences(text[0]) | sequences(text[1]), fewest=3)
    toxic = {sequence: n for sequence, n in toxic.items() if weight(n, 0) > least}
    wanted = plain.sparkSession.sparkContext.broadcast(sorted({letters for letters, _ in toxic}))

    def known() -> Callable[[tuple[str, str]], Counter[str]]:
        search = automaton(wanted.value)
        return lambda text: occurrences(search, text)

    clean = _tallied(plain.where("label = 0"), known)
    telling = [(weight(n, clean[sequence]), sequence) for sequence, n in toxic.items()]
    finder = SequenceFinder([sequence for w, sequence in sorted(telling, reverse=True)[:most] if w > least])
    shared = plain.sparkSession.sparkContext.broadcast(finder)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.found(text) for text in zip(batch["as_is"], batch["restored"], strict=True)]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "found": found})

    rows = plain.mapInPandas(find, "key long, label int, found array<int>").toPandas().sort_values("key")
    has = np.zeros((len(rows), len(finder.sequences)))
    for row, found in enumerate(rows["found"]):
        has[row, np.asarray(found, np.int64)] = 1
    return ToxicityModel(restorer, finder, fit_logistic(has, rows["label"].to_numpy(np.int64), penalty=.1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 6000,
                 doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Count letters over all of ``docs`` and fit to at most ``most`` of those
    that are labelled.  Copies with the same label, also with changed words inside,
    count once."""
    restorer = Restorer(*letter_counts(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast(restorer)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 100):
                batch = whole.iloc[at:at + 100]
                plain = [shared.value.plain(bytes(t).decode("utf-8", "replace")) for t in batch["text"]]
                yield pd.DataFrame({"key": batch["key"].to_numpy(), "label": batch["label"].to_numpy(),
                                    "sketch": [sketch(bytes(t)).tobytes() for t in batch["text"]],
                                    "as_is": [p[0] for p in plain], "restored": [p[1] for p in plain]})

    rows = labelled_rows(docs, labels, label, most, doc_id, text).withColumn("key", F.xxhash64("text", "label")).dropDuplicates(["key"])
    plain = materialize(rows.mapInPandas(prepare, "key long, label int, sketch binary, as_is string, restored string"))
    sample = plain.select("key", "label", "sketch").toPandas().sort_values("key")
    sketches = np.frombuffer(b"".join(sample["sketch"]), np.uint64).reshape(len(sample), -1) if len(sample) else np.zeros((0, 1), np.uint64)
    chosen = sample[without_copies(sketches, sample["label"].to_numpy())]
    # An Arrow table is read by Spark itself; rows would start another set of Python processes.
    keys = docs.sparkSession.createDataFrame(pa.table({"key": pa.array(chosen["key"], pa.int64())}))
    return fit(plain.join(F.broadcast(keys), "key"), restorer, chosen["label"].mean() if len(chosen) else 0.0)


def with_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text: str = "text",
                  into: str = "toxicity_score") -> DataFrame:
    """``docs`` with the chance that a document is toxic, from 0 to 1, in ``into``.

    Null and empty texts have no evidence and get the lowest score.  Repeated
    rows are scored alike.  A column named ``into`` is replaced.
    """
    short_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(into, score(text))
