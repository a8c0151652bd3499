"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document isn't in the fold held out, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != held_out


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``most`` labelled documents, the same ones
    on every run; texts as UTF-8 bytes.

    Rows without an id or label are left out.  The labels chosen are few by
    ``most``, so they are sent to the documents and these aren't shuffled.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    chosen = usable.select(doc_id, F.col(label).alias("_label")).orderBy(F.xxhash64(doc_id), "_label").limit(most)
    return docs.select(doc_id, F.coalesce(F.col(text).cast("binary"), F.lit(bytearray())).alias("_text")).join(
        F.broadcast(chosen), doc_id).select(F.col("_text").alias("text"), F.col("_label").cast("int").alias("label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(y))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), x.T @ (y - p) - penalty * weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The chance of label 1 under ``fit_logistic``'s weights."""
    return 1 / (1 + np.exp(-np.clip(np.column_stack([x, np.ones(len(x))]) @ weights, -30, 30)))
