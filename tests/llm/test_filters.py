"""Address rules, the two classifiers and the pipeline."""

from __future__ import annotations

import pickle
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import quality, toxicity, url_rules
from tickframe.llm.labelled import outside_fold


def test_aliases_take_over_decisions(spark):
    link = "<link href='{}' rel=canonical>"
    pages = [
        (1, "http://bad.net/x", None), (2, "https://mirror.org/a?utm_source=q", link.format("http://WWW.bad.net/x/#top")),
        (3, "http://mirror.org/a", ""), (4, "http://other.org/", "<meta http-equiv=refresh content='0; url=//mirror.org/a'>"),
        (5, "http://free.org/", link.format("http://bad.net/x")), (6, "http://plain.org/b?id=1", ""), (7, None, None), (8, "nonsense", "x"),
        (9, "http://sub.good.bad.net/en/1", ""), (10, "http://good.bad.net", ""), (11, "HTTP://A.Bad.NET/?q", ""), (11, "HTTP://A.Bad.NET/?q", "")]
    table = spark.createDataFrame([(*p, "h") for p in pages], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame([("bad.net/", "block"), ("good.bad.net/en/", "allow")], "rule string, action string")
    got = [tuple(r) for r in url_rules.judge_pages(table, rules).orderBy("page_id").collect()]
    assert [(r[0], r[3], r[4]) for r in got] == [
        (1, "bad.net/", "block"), (2, None, "block"), (3, None, "block"), (4, None, "block"), (5, None, "block"), (6, None, "allow"),
        (7, None, "allow"), (8, None, "allow"), (9, "good.bad.net/en/", "allow"), (10, None, "allow"), (11, "bad.net/", "block"), (11, "bad.net/", "block")]
    assert got[10][1:3] == ("a.bad.net", "/") and got[6][1:3] == got[7][1:3] == ("", "")
    freed = rules.union(spark.createDataFrame([("free.org/", "allow")], rules.schema))
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge_pages(table, freed).collect()}[2] == "allow"
    assert url_rules.judge_pages(table.limit(0), rules).count() == 0


def test_rules_fit_link_targets_that_are_no_pages(spark):
    refresh = "<meta http-equiv=refresh content='0; url={}'>"
    pages = [(1, "http://a.org/", refresh.format("http://bad.net/x")), (2, "http://b.org/", "<link rel=canonical href=//www.bad.net/y/>"),
             (3, "http://c.org/", refresh.format("http://bad.net/free/1")), (4, "http://d.org/", refresh.format("http://else.org/")),
             (5, "http://e.org/", refresh.format("http://d.org/"))]
    rules = spark.createDataFrame([("bad.net/", "block"), ("bad.net/free/", "allow")], "rule string, action string")
    got = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"} and len(got) == 5


def labelled_documents(prose):
    """Made-up documents: a fifth shouts, and a fifth has an insult in it."""
    rng, rows = random.Random(6), []
    for i in range(600):
        lines = [prose(rng.randint(5, 20), 1000 * i + k) + "." for k in range(rng.randint(1, 6))]
        bad, rude = i % 5 == 0, i % 5 == 1
        if bad:
            lines = [lines[0], *(line.upper().replace(" ", "!! ") for line in [*lines, lines[0]])]
        if rude:
            lines[-1] += rng.choice([" blarkhead", " blarkheads", " grunzl"])
        rows.append((i, "\n".join(lines), int(not bad), int(rude)))
    return rows


def test_classifiers_on_held_out_documents(spark, prose, odd_documents):
    rows = spark.createDataFrame(labelled_documents(prose), "doc_id long, text string, quality int, toxic int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", "quality", "toxic").union(
        spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int"))
    train = outside_fold(F.col("doc_id"), 4, 2)
    field, model = quality.fit_quality(docs, labels.where(train)), toxicity.fit_toxicity(docs, labels.where(train))
    scored = toxicity.with_toxicity(spark, quality.with_quality(spark, rows, field), model).where(~train).toPandas()
    assert ((scored["quality_score"] >= .3) == scored["quality"]).mean() > .97
    assert ((scored["toxicity_score"] >= .3) == scored["toxic"]).mean() > .97
    disguised = model.scores(["ore tavin bl4rkhe@d melu", "b l a r k h e a d", "blaaarkhead", "ore tavin", None])
    assert (disguised[:3] > .3).all() and (disguised[3:] < .3).all()
    odd = toxicity.with_toxicity(spark, quality.with_quality(spark, odd_documents, field), model).toPandas()
    assert len(odd) == 12 and odd[["quality_score", "toxicity_score"]].apply(lambda s: s.between(0, 1)).all().all()
    assert quality.with_quality(spark, docs.limit(0), field).count() == 0


def test_only_whole_copies_with_one_label_count_once(prose):
    head, foot = prose(12, 1), prose(12, 2)
    texts = [f"{head} {prose(80, 10 + i)} {foot}" for i in range(5)]
    rows = [(t, 0) for t in texts] + [(texts[0], 1), (texts[0], 0), (texts[1].replace("tavin", "other", 1), 0), ("", 0), ("", 0)]
    sketches, labels = np.array([toxicity.sketch(t.encode()) for t, _ in rows]), np.array([label for _, label in rows])
    assert np.flatnonzero(toxicity.without_copies(sketches, labels)).tolist() == [0, 1, 2, 3, 4, 5, 8]
    assert not toxicity.without_copies(sketches[:0], labels[:0]).any()


def test_common_disguises_are_restored(spark):
    """Words and their disguises are made up for the test."""
    words = ["idiot", "fool", "killjoy", "loser", "losers", "żółw", "дурак", "idioty"]
    docs = spark.createDataFrame([(" ".join(words * 50),)], "text string")
    restorer = toxicity.Restorer(*toxicity.letter_counts(docs))
    for disguised, word in [("id10t", "idiot"), ("f00l", "fool"), ("ki11joy", "killjoy"), ("idio7", "idiot"), ("loser5", "losers"),
                            ("iddiot", "idiot"), ("!diot", "idiot"), ("żó1w", "żółw"), ("дур@к", "дурак")]:
        assert word in restorer.restore(disguised).split(), disguised
    assert restorer.plain("(loser) fool!")[1].split() == ["loser", "fool"]


def test_words_that_only_toxic_documents_repeat(spark, prose):
    """The insult is made up; clean documents have it once, or inside of words."""
    rows = []
    for i in range(400):
        insults = [f"grunzl{end}" for end in ("ore", "pom", "ino")]
        words = prose(40, i).split() + (insults if i % 4 == 0 else insults[:1] + ["be" + w for w in insults])
        rows.append((i, " ".join(random.Random(i).sample(words, len(words))), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300"))
    assert ((model.scores([t for _, t, _ in rows[300:]]) >= .3) == [toxic for *_, toxic in rows[300:]]).all()


def test_counts_in_small_parts_add_up(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(prose(30, i), prose(5, i)) for i in range(40)], "as_is string, restored string").coalesce(1)

    def counted():
        letters, counts = toxicity.letter_counts(docs, "as_is")
        return letters, counts.tolist(), toxicity._tallied(docs, lambda: lambda text: toxicity.sequences(text[0]), fewest=3)

    whole = counted()
    monkeypatch.setattr(toxicity, "AT_ONCE", 70)
    monkeypatch.setattr(toxicity, "HELD", 50)
    assert counted() == whole and len(whole[2]) > 50


def test_tasks_get_costs_of_letters_without_their_counts():
    counts = np.ones((40, 40, 40))
    restorer = toxicity.Restorer("abi", counts)
    assert len(pickle.dumps(restorer)) < .6 * counts.nbytes
    assert restorer.costs.shape == counts.shape


def test_classifiers_without_labels_are_undecided(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.mean_chances([b"x"], quality.fit_quality(odd_documents, labels)).tolist() == [.5]
    assert toxicity.fit_toxicity(odd_documents, labels).scores(["x"]).tolist() == [.5]


def test_chances_of_a_chain_match_all_state_sequences():
    rng = np.random.default_rng(8)
    good, links, starts = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 4, 5])
    chances, pairs = quality.chain_chances(good, links, starts)
    want, both = np.zeros(7), np.zeros((2, 2))
    for start, end in zip(starts, [4, 5, 7], strict=True):
        weights = {}
        for code in range(2 ** (end - start)):
            s = [code >> k & 1 for k in range(end - start)]
            weights[tuple(s)] = np.exp(good[start:end] @ s + sum(links[a, b] for a, b in zip(s, s[1:], strict=False)))
        total = sum(weights.values())
        for s, w in weights.items():
            want[start:end] += np.array(s) * w / total
            for a, b in zip(s, s[1:], strict=False):
                both[a, b] += w / total
    assert np.allclose(chances, want) and np.allclose(pairs, both)


def test_pipeline_stages_on_odd_documents(spark, prose, odd_documents, tmp_path):
    rows = spark.createDataFrame(labelled_documents(prose), "doc_id long, text string, quality int, toxic int")
    rows.select(F.col("doc_id") + 100, "quality", "toxic").toDF("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_documents.unionByName(rows.select(F.col("doc_id") + 100, "text").toDF("doc_id", "text"), allowMissingColumns=True)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "near_duplicates", "repeats", "packing"]
    for docs in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, str(tmp_path))
            assert out.schema.simpleString() == docs.schema.simpleString(), name
            out.write.parquet(path := f"{tmp_path}/{name}{docs.count()}")
            docs = spark.read.parquet(path)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r["doc_id"] for r in packed.collect()}
    assert not kept & {100 + i for i in range(0, 600, 5)} and len(kept) > 340


def test_an_id_on_two_texts_keeps_both(spark, prose, tmp_path):
    docs = spark.createDataFrame([(1, prose(80, 1), 0), (1, prose(80, 2), 0), (2, prose(80, 2), 0), (3, prose(80, 3), 0), (3, prose(80, 3), 0)],
                                 "doc_id long, text string, _text int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(1, prose(80, 1)), (1, prose(80, 2)), (3, prose(80, 3))])
    assert kept.columns == docs.columns


def test_restored_words_match_trying_all_paths():
    """The letter counts and words are made up."""
    rng = np.random.default_rng(4)
    restorer = toxicity.Restorer("abilost", rng.integers(0, 9, (9, 9, 9)).astype(float))

    for _ in range(300):
        word = "".join(rng.choice(list("abost10!|($5."), rng.integers(1, 7)))
        shorten = bool(rng.integers(2))
        ways, got = spelled(restorer, word, shorten), restorer._decode(word, shorten)
        assert min(cost for cost, text in ways if text == got) == pytest.approx(min(ways)[0], rel=1e-4)


def spelled(restorer, word: str, shorten: bool) -> list[tuple[float, str]]:
    """The cost of every text that a short word may stand for."""
    found = [(0.0, "", 0, 0, "")]
    for at, sign in enumerate(word):
        letters = [(sign, 0.0)] if sign.isalpha() else [(c, 1.0) for c in toxicity.DISGUISES.get(sign, "")]
        if not letters:
            continue
        after = []
        for cost, text, a, b, last in found:
            for letter, more in letters:
                c = restorer.places.get(letter, 8)
                after.append((cost + more + restorer.costs[a, b, c], text + letter, b, c, sign))
            if not word[:at + 1].strip(toxicity.BEFORE) or not word[at:].strip(toxicity.AFTER) or shorten and sign == last:
                after.append((cost + 1.0, text, a, b, sign))
        found = after
    return [(cost + restorer.costs[a, b, 0], text) for cost, text, a, b, _ in found]


def test_long_words_take_time_by_their_length():
    restorer = toxicity.Restorer("abi", np.ones((5, 5, 5)))
    start = time.monotonic()
    for word in ("!" * 200_000, "|" * 200_000, "a" + "!" * 200_000, "ab" * 500_000):
        restorer.restore(word)
    assert time.monotonic() - start < 60
