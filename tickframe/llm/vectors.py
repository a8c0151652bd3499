"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one, where a high cosine is a small distance.  A
hash adds a random shift to a random projection and divides the line into
steps, so near vectors usually fall into the same step.  Several projections
together name a bucket and several tables of buckets make it very likely that a
near pair meets at least once.  Pairs that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components, smallest_linked
from tickframe.llm.groups import whole_groups
from tickframe.session import materialize

#: Width of a projection's steps, for vectors of length one.
STEP = 1.0


def same_step(distance: float) -> float:
    """The chance that a projection puts two vectors into the same step."""
    t = STEP / distance
    return erf(t / sqrt(2)) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


def table_sizes(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """``(projections, tables)``: enough projections that a vector meets about
    one unrelated vector of ``rows`` in a bucket, and enough tables that a pair
    just at ``cosine`` is missed with a chance of ``missed`` at most."""
    projections = max(1, ceil(log(max(rows, 2)) / -log(same_step(sqrt(2)))))
    meets = same_step(sqrt(2 * (1 - min(cosine, 1 - 1e-9)))) ** projections
    return projections, max(1, ceil(log(missed) / log(1 - meets)))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label", cosine: float = 0.98, missed: float = 0.002,
                 block_rows: int = 2048) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Two vectors of the same label and size are linked when their cosine is at
    least ``cosine``.  ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest id reachable over links; ``kept`` marks the
    vector of that id.  A vector that is null, empty or zero, holds a null or
    non-finite number, or has no label is linked to nothing.  Repeated rows are
    linked to each other like any equal vectors.

    Equal vectors are hashed once, with their number.  A bucket of over
    ``block_rows`` vectors is compared block by block, every two blocks in a
    task of their own.
    """
    own = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                         F.col(embedding).cast("array<double>").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = F.coalesce((size > 0) & (size < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    rows = materialize(own.select("vec_id", F.when(usable, F.xxhash64("label", "vector")).alias("one"),
                                  F.when(usable, F.xxhash64(F.lit(1), "label", "vector")).alias("two")))
    classes = materialize(
        own.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("class"), F.xxhash64("label", "vector").alias("one"),
                F.xxhash64(F.lit(1), "label", "vector").alias("two"), "label", "vector", "first_id", "copies"))
    found = materialize(_links(classes, cosine, missed, block_rows))
    linked = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    near = found.groupBy("class").agg(F.sum("links").alias("links"))
    places = classes.select("class", "one", "two", "first_id", "copies").join(near, "class", "left").join(
        linked.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    named = places.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = places.join(named, "component").select(
        "one", "two", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(result, ["one", "two"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _links(classes: DataFrame, cosine: float, missed: float, block_rows: int) -> DataFrame:
    """``(class, root, links)``: in one bucket, how many vectors a class is
    linked to and the first class that it is linked with over any links."""
    projections, tables = table_sizes(classes.count(), cosine, missed)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                random = np.random.default_rng([size, projections, tables])
                lines = random.standard_normal((size, tables * projections))
                shifts = random.uniform(0, STEP, tables * projections)
                mixers = random.integers(1 << 62, size=(tables, projections)) | 1
                units = unit_rows(part["vector"])
                steps = np.floor((units @ lines + shifts) / STEP).astype(np.int64)
                buckets = (steps.reshape(-1, tables, projections) * mixers).sum(axis=2)
                yield pd.DataFrame({"class": part["class"].to_numpy(), "buckets": list(buckets)})

    signed = materialize(classes.select("class", "vector").mapInPandas(hashed, "class long, buckets array<long>"))
    spread = signed.join(classes.select("class", "label", F.size("vector").alias("size")), "class").select(
        "class", "label", "size", F.posexplode("buckets").alias("table", "bucket")).select(
        "class", "table", F.xxhash64("label", "size", "table", "bucket").alias("bucket"))
    busy = spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    members = spread.join(busy, "bucket").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    met = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).withColumn(
        "meeting", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    rows = met.select("class", "table", "block", "other", "meeting").join(signed, "class").join(
        classes.select("class", "vector", "copies"), "class")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "meeting"):
            for members in frame.groupby("meeting").indices.values():
                if len(members) > 1:
                    yield _compared(frame.iloc[members], cosine)

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(
        compare, "class long, root long, links long")


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _compared(part: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The exact links between the vectors that met.  A pair that already met in
    an earlier table, or whose blocks have a meeting of their own, is left to it."""
    units, buckets = unit_rows(part["vector"]), np.stack(part["buckets"].to_numpy())
    block, other, table = (part[c].to_numpy() for c in ("block", "other", "table"))
    left, right = np.nonzero(units @ units.T >= cosine)
    once = (left < right) & (block[left] == other[right])
    left, right = left[once], right[once]
    first = (buckets[left] == buckets[right]).argmax(axis=1) == table[left]
    left, right = left[first], right[first]
    copies, classes = part["copies"].to_numpy(), part["class"].to_numpy()
    links = np.bincount(left, copies[right], len(part)) + np.bincount(right, copies[left], len(part))
    some = links > 0
    return pd.DataFrame({"class": classes[some], "root": classes[smallest_linked(len(part), left, right)][some],
                         "links": links[some].astype(np.int64)})
