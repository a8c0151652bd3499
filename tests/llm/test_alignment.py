"""Aligned tokens against a plain comparison of byte offsets."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pyarrow.parquet
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tickframe.llm import alignment
from tickframe.llm.queries import align_vocabularies, aligned_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def plainly(texts: dict) -> dict:
    """Each text's figures, from the tokenizers' own files and sets of byte offsets."""
    one = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = {c: b for b, c in enumerate(
        chr(b) if chr(b).isprintable() and b not in (32, 160, 173) else chr(256 + sum(
            not chr(x).isprintable() or x in (32, 160, 173) for x in range(b))) for b in range(256))}
    groups, links = {}, {}
    for key, text in texts.items():
        whole = b" " + (text or "").encode()
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, two.encode(text or "")
        spelled = [bytes(letters[c] for c in one.id_to_token(i)) for i in a], [
            bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups[key], links[key] = [], []
        if not text or any(b"".join(side) != whole for side in spelled):
            groups[key] = None
            continue
        ends = [dict(zip(accumulate(map(len, side)), range(1, len(side) + 1), strict=True)) for side in spelled]
        i = j = 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end], ends[1][end]
            groups[key].append((a[i:k], b[j:m]))
            links[key].append((a[k - 1], b[m - 1]))
            i, j = k, m
    count = Counter(link for own in links.values() for link in own)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {key: (0,) * 6 + ("",) if groups[key] is None else (
        sum(len(a) for a, _ in groups[key]), sum(len(b) for _, b in groups[key]), len(groups[key]), len(own),
        sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[key])) for key, own in links.items()}


def test_groups_and_links_match_plain_offsets(spark, odd_documents, prose, monkeypatch):
    """The texts are made up."""
    texts = ["tab\t and  two   spaces \n\n end ", "under▁line", "<|endoftext|> and </s><0x41>", "  lead", "ünïcödé ﬁ ① 한국어", "x" * 3000,
             *(prose(40, i) for i in range(6)), prose(40, 1)]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text").where("doc_id is not null"))
    rows = docs.collect()
    want = plainly(dict(enumerate(r["text"] for r in rows)))
    want = Counter((r["doc_id"], *want[i]) for i, r in enumerate(rows))
    for block in (alignment.BLOCK, 500):
        monkeypatch.setattr(alignment, "BLOCK", block)
        got = alignment.align_tokenizers(docs.repartition(3), *align_vocabularies(FOLDER))
        assert Counter(map(tuple, got.collect())) == want
    nameless = alignment.align_tokenizers(odd_documents.where("doc_id is null"), *align_vocabularies(FOLDER))
    assert [r["doc_id"] for r in nameless.collect()] == [None, None]
    assert alignment.align_tokenizers(docs.limit(0), *align_vocabularies(FOLDER)).count() == 0


def test_few_blocks_are_held_together(spark, prose, monkeypatch, tmp_path):
    monkeypatch.setattr(alignment, "BLOCK", 100)
    monkeypatch.setattr(alignment, "fresh_dir", lambda *_: str(tmp_path))
    docs = spark.createDataFrame([(i, prose(20, i)) for i in range(60)], "doc_id long, text string").coalesce(1)
    assert alignment.align_tokenizers(docs, *align_vocabularies(FOLDER)).count() == 60
    stored = [pyarrow.parquet.ParquetFile(file).metadata for file in (tmp_path / "blocks").glob("*.parquet")]
    groups = [meta.row_group(i).num_rows for meta in stored for i in range(meta.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= 8


def test_stored_blocks_are_not_shuffled(spark, prose):
    """Only the counts of pairs are; the rows come from where the blocks are stored."""
    docs = spark.createDataFrame([(i, prose(20, i)) for i in range(20)], "doc_id long, text string")
    aligned = alignment.align_tokenizers(docs, *align_vocabularies(FOLDER))
    assert aligned.count() == 20
    assert "Exchange" not in aligned._jdf.queryExecution().executedPlan().toString()


def test_documents_of_a_store(spark):
    import hashlib
    root = os.path.join(data_dir(), "odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    want = {key: (*row[:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest()) for key, row in plainly(texts).items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in aligned_documents(spark, root).collect()} == want
