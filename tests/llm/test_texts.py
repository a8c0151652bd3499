"""Passages, fingerprints, tokens, packing and page text against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import bpe, fingerprints, packing, repeats
from tickframe.llm.html_text import visible_text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plainly_kept(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        keep = np.ones(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                keep[i:i + length] = False
        out.append(bytes(np.frombuffer(t, np.uint8)[keep]))
    return out


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_repeated_passages_match_counting_all_strings(spark, prose, odd_documents, group_rows, monkeypatch):
    passage = prose(90, 50)
    texts = [prose(40 + i, i) + passage[i % 7:] + prose(30, 90 + i) for i in range(12)]
    texts += ["ab" * 300, "ab" * 199 + "c", prose(60, 70) * 2, "é" * 500, passage[:400], passage[:399]]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(
        odd_documents.where("doc_id is null or doc_id != 7").select("doc_id", "text"))
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (400, group_rows))
    rows = repeats.without_repeats(docs.withColumn("start", F.lit(1))).collect()
    raw = [(r["text"] or "").encode() for r in rows]
    assert [bytes(r["repeats"]["kept"]) for r in rows] == plainly_kept(raw, 400)
    assert all(r["repeats"]["n_bytes"] - r["repeats"]["n_removed"] == len(r["repeats"]["kept"]) for r in rows)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_of_many_short_words(spark):
    """Passages are made up: 51 words in fewer than 400 bytes, and 50 words."""
    def words(n, seed):
        return " ".join(f"{seed}{chr(97 + i % 26)}{i}" for i in range(n))
    long, short = words(51, "p"), words(50, "q")
    texts = [f"{words(20, 'a')} {long}\n{words(9, 'b')}", f"{words(7, 'c')} {long.replace(' ', '  ')}", f"{words(30, 'd')} {short} end",
             f"{words(3, 'e')} {short}", long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["repeats"]["kept"]).decode() for r in repeats.without_repeats(docs, words=51).collect()}
    assert len(long) < 400 and got == {0: f"{words(20, 'a')} {words(9, 'b')}", 1: f"{words(7, 'c')} ", 2: texts[2], 3: texts[3], 4: ""}
    assert [r["repeats"]["n_removed"] for r in repeats.without_repeats(docs).collect()] == [0] * 5


@pytest.mark.parametrize("length", [24, 90])
def test_short_passages_match_counting_all_strings(spark, prose, length):
    texts = [prose(9 + i, i) + prose(30, 50)[i:60 + 9 * i] + prose(5, 90 + i) for i in range(9)]
    rows = repeats.without_repeats(spark.createDataFrame([(t,) for t in texts], "text string"), length=length).collect()
    assert [bytes(r["repeats"]["kept"]) for r in rows] == plainly_kept([r["text"].encode() for r in rows], length)


def test_suffix_arrays_stay_few_and_miss_nothing():
    rng = np.random.default_rng(5)
    values = rng.integers(300, size=900)
    arrays, found = repeats.SuffixArrays(), set()
    for at in range(0, 900, 30):
        keys = np.array([b"%05dx" % v for v in values[at:at + 30]], "S17")
        found |= set(arrays.add(keys, np.arange(at, at + 30)).tolist())
        assert len(arrays.levels) <= 8
    counts = Counter(values.tolist())
    assert found == {i for i, v in enumerate(values.tolist()) if counts[v] > 1}


def test_fingerprints_ignore_order_and_change_in_place(spark, odd_documents):
    a, b, c = "First part.\n", "Second part.\n", "Third part.\n"
    rows = spark.createDataFrame([(a + b + c, c + a + b, a + b, c)], "x string, y string, less string, part string")
    prints = rows.select(*(fingerprints.fingerprint(F.col(n)).alias(n) for n in rows.columns))
    got = prints.select("*", fingerprints.changed(F.col("less"), inserted=F.col("part")).alias("more"),
                        fingerprints.changed(F.col("x"), deleted=F.col("part")).alias("fewer"),
                        fingerprints.likeness(F.col("x"), F.col("less")).alias("near"),
                        fingerprints.likeness(F.col("less"), F.col("part")).alias("apart")).first()
    assert got["x"] == got["y"] == got["more"] != got["less"] == got["fewer"]
    assert got["near"] > .6 > .3 > got["apart"]
    odd = odd_documents.select("text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert len({r["f"] for r in odd}) == len({r["text"] or "" for r in odd})


def test_tokens_are_those_of_the_library(spark, prose, odd_documents):
    library = Tokenizer.from_file(VOCABULARY)
    own = bpe.WordEncoder(bpe.read_vocabulary(VOCABULARY))
    rng = random.Random(2)
    texts = ["".join(rng.choice("abeinorst'éßΣ.,19 \ń日🙂") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += [prose(200, 9), "don't I'LL <|startoftext|><|endoftext|>x", "İ ǅ ẞ \x85\x1c", "x" * 3000]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    ids = odd_documents.select("text", bpe.encoded(spark, F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("*", bpe.decoded(spark, F.col("ids"), vocabulary).alias("back")).collect():
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want and row["back"] == library.decode(want, skip_special_tokens=False)


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits)[1]] -= n
        else:
            room.append(capacity - n)
    return sorted(room)


def test_packing_is_best_fit_decreasing_without_gaps(spark):
    rng = random.Random(4)
    rows = [(i if i % 9 else None, None if i % 11 == 0 else bytes(4 * rng.choice([0, 1, 1, 5, 9, 30, 70]))) for i in range(500)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, ids binary, sequence int").repartition(5)
    pieces = packing.cut_pieces(docs, "ids", 32, 7)
    got = packing.pack(pieces, 32).toPandas()
    assert got["length"].sum() == sum(len(r[1] or b"") // 4 + 1 for r in rows)
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    used = got.groupby("sequence_id")["length"].sum()
    assert sorted(32 - used) == best_fit(got["length"].tolist(), 32)
    assert packing.pack(pieces.limit(0), 32).count() == 0
    again = packing.pack(packing.pack(pieces, 32).withColumn("offset", F.lit(-1)), 32)
    assert again.columns == got.columns.tolist() and again.where("offset < 0").count() == 0


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p>a<p>b<br>c", "a\n\nb\nc"), ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>No<tr><td>fig tree<td>7</table>", "Name      No\nfig tree  7"),
    ("<title>t</title>x<script>'</p>'</script><i hidden>n</i><b style='display: none'>n</b>y &amp; z", "xy & z"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>" * 3000 + "deep", "deep"), ("</p></td><li", ""),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_text_in_a_row_outside_its_cells():
    assert visible_text("<table><tr>loose<td>a<td>b</table>").split() == ["loose", "a", "b"]


def test_visible_parts_of_hidden_elements():
    assert visible_text("<div style='visibility:hidden'>a<b style='visibility: visible'>b<i>c</i></b>d</div>e") == "bc\ne"
    assert visible_text("<div style='display:none'>a<b style='visibility: visible'>b</b></div>e") == "e"
    assert visible_text("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>") == "- b"


def test_only_repeated_words_are_searched_for(spark, prose):
    passage, long = prose(60, 5), "x" * 900
    docs = spark.createDataFrame([(1, f"{passage} one"), (2, f"two {passage}"), (3, long), (4, long)], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["repeats"]["kept"]).decode() for r in repeats.without_repeats(docs, length=None, words=51).collect()}
    assert got == {1: "one", 2: "two ", 3: long, 4: long}


def test_word_search_takes_one_python_process_a_task(spark, prose, monkeypatch):
    """Python steps that follow each other without a shuffle run at once, each in its own process."""
    plans, materialize = [], repeats.materialize

    def kept(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return materialize(rows)

    monkeypatch.setattr(repeats, "materialize", kept)
    docs = spark.createDataFrame([(1, prose(60, 5)), (2, f"two {prose(60, 5)}")], "doc_id long, text string")
    rest = repeats.without_repeats(docs, length=None, words=51).where("repeats.n_removed > 0")
    plans.append(rest._jdf.queryExecution().executedPlan().toString())
    assert rest.count() == 2
    steps = [re.findall("MapInPandas|ArrowEvalPython|Exchange", plan) for plan in plans]
    assert "MapInPandas" in steps[0] and "ArrowEvalPython" in steps[-1]
    assert all("Exchange" in pair for own in steps for pair in pairwise(own))
