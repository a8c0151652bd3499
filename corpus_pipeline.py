"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage gets the documents that the
one before kept, written as Parquet and read again, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, packing, quality, repeats, simhash, toxicity
from tickframe.llm.queries import ACCEPTED, END_ID, SEQUENCE_TOKENS, table, word_vocabulary
from tickframe.session import checkpoint_root, fresh_dir


#: Passages of so many words are removed where they repeat.
PASSAGE_WORDS = 51


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic; null and empty texts stay, and so do repeated rows."""
    model, score = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels")), unused(docs, "_score")
    return toxicity.with_toxicity(spark, docs, model, into=score).where(F.col(score) < ACCEPTED).drop(score)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality.  Null and empty texts are judged like a text
    without lines, and repeated rows alike."""
    field, score = quality.fit_quality(docs, table(spark, sf_dir, "labels")), unused(docs, "_score")
    return quality.with_quality(spark, docs, field, into=score).where(F.col(score) >= ACCEPTED).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so an id on two texts keeps both.  Rows
    without an id stay; repeated rows become one.
    """
    text_key = unused(docs, "_text")
    named = docs.where("doc_id is not null").withColumn(text_key, F.xxhash64("text"))
    key = F.struct("doc_id", F.col(text_key).alias("text"))
    groups = simhash.near_duplicate_groups(named.select(key.alias("doc_id"), "text"))
    dropped = groups.where("doc_id != component_id").select("doc_id.doc_id", F.col("doc_id.text").alias(text_key)).distinct()
    kept = named.join(dropped, ["doc_id", text_key], "left_anti").dropDuplicates(["doc_id", text_key])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once.
    A document that lost all its text is dropped."""
    found = unused(docs, "_repeats")
    rest = repeats.without_repeats(docs, into=found, length=None, words=PASSAGE_WORDS)
    text = F.when(F.col(found).n_removed == 0, F.col("text")).otherwise(F.col(found).kept.cast("string"))
    return (rest.where((F.col(found).n_removed == 0) | (F.col(found).n_removed < F.col(found).n_bytes)).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences.
    Null and empty texts are an end id alone; repeated rows are packed each time."""
    ids = bpe.encoded(spark, F.col("text"), word_vocabulary())
    pieces = packing.cut_pieces(docs.select("doc_id", ids.alias("ids")), "ids", SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each kept in the shared folder."""
    checkpoint_root(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{fresh_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
