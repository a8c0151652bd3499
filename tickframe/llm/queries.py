"""The text operators applied to whole tables of a store.

Every function takes the session and the folder with the store's tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import alignment, bpe, html_text, packing, quality, repeats, secret_scan, simhash, toxicity, url_rules, vectors
from tickframe.llm.labelled import outside_fold

#: Rules for pages: the longest that fits decides.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Tokens in a packed sequence, and the id that ends a document in it.
SEQUENCE_TOKENS, END_ID = 2048, 0
#: Scores from here on count as label 1.
ACCEPTED = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_vocabulary() -> str:
    """The vocabulary that marks word ends, from the folder ``TOKENIZER_DIR``."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the group of near copies that it is in."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the rule that fits its address and whether it is let in."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, action string")
    return url_rules.judge_pages(table(spark, root, "pages"), rules)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near copies and the group it is in."""
    return vectors.near_vectors(table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out for tests."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    train = outside_fold(F.col("doc_id"), folds=5, held_out=0)
    field = quality.fit_quality(docs, labels.where(train))
    scored = quality.with_quality(spark, docs.select("doc_id", "text"), field, into="score")
    return scored.select("doc_id", (~train).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    rest = repeats.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they stand for."""
    vocabulary = word_vocabulary()
    ids = table(spark, root, "documents").select("doc_id", bpe.encoded(spark, F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decoded(spark, F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"))


def visible_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, root, "pages").select("page_id", html_text.page_text(spark, F.col("html")).alias("text"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    ids = bpe.encoded(spark, F.col("text"), word_vocabulary())
    pieces = packing.cut_pieces(table(spark, root, "documents").select("doc_id", ids.alias("ids")), "ids", SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out for tests."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    train = outside_fold(F.col("doc_id"), folds=4, held_out=2)
    model = toxicity.fit_toxicity(docs, labels.where(train))
    scored = toxicity.with_toxicity(spark, docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", (~train).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def align_vocabularies(folder: str) -> tuple[str, bytes]:
    """The two vocabularies that are compared: ranks of byte sequences and a piece model."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), encoding="ascii") as ranks, open(
            os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return ranks.read(), model.read()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document, with digests of the groups."""
    docs = table(spark, root, "documents")
    return alignment.align_tokenizers(docs, *align_vocabularies(os.environ["TOKENIZER_DIR"]), digest=True).withColumnRenamed(
        "groups", "groups_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has secrets, and how many of each known form."""
    found = secret_scan.with_secrets(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    forms = F.filter("secrets", lambda s: s["kind"] != secret_scan.NAMED)

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(secrets.kind, kind -> kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind, *_ in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(spans(forms), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))
