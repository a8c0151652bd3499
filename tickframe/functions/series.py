"""Ordered per-key series operations that never put a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(time)`` sorts every row of a key in
a single task, so one heavily traded instrument becomes one straggler.  The
functions here split each key's series into time chunks (``chunk_seconds``
long, a day by default), do the work inside ``(key, chunk)`` partitions, and
bridge the chunk boundaries through a small table with one row per chunk:

* :func:`running` - inclusive running sum / count / max / min / last-non-null,
  as the chunk-local running value plus the carry of all earlier chunks;
* :func:`previous` - the previous row's values, taking the first row of a
  chunk from the last row of the preceding non-empty chunk;
* :func:`positions` - the 0-based row number of each row within its key;
* :func:`trailing` - window expressions that look back at most ``lookback``
  rows, evaluated in fixed-size position blocks that each carry a halo copy
  of the ``lookback`` rows before them;
* :func:`smoothed` - exponential averages, which enter each chunk with the value
  that all earlier chunks add up to.

The chunk tables hold one row per key and chunk, so they are tiny next to the
data; Spark's adaptive execution broadcasts them when their measured size is
below the broadcast threshold and shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = 86_400

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def chunk_id(ts: Column, chunk_seconds: int) -> Column:
    """Index of the ``chunk_seconds``-long chunk of a timestamp (floor division)."""
    micros = F.unix_micros(ts)
    size = F.lit(chunk_seconds * 1_000_000)
    return ((micros - F.pmod(micros, size)) / size).cast("long")


def _chunked(df: DataFrame, order: Sequence[str], chunk_seconds: int) -> DataFrame:
    return df.withColumn("_chunk", chunk_id(F.col(order[0]), chunk_seconds))


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            aggs: dict[str, tuple[str, Column]], chunk_seconds: int = DAY) -> DataFrame:
    """Add inclusive running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``count`` (non-null values), ``max``, ``min`` or ``last`` (the latest
    non-null value).  ``order`` must order the rows of a key uniquely; its
    first column is a timestamp that defines the chunks.
    """
    keys, order = list(keys), list(order)
    d = _chunked(df, order, chunk_seconds)
    wl = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(_UNBOUNDED, _CURRENT)
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(_UNBOUNDED, -1)
    local, totals, carries, finals = [], [], [], []
    for name, (kind, col) in aggs.items():
        lname, tname, cname = f"_l_{name}", f"_t_{name}", f"_c_{name}"
        if kind == "sum":
            local.append(F.sum(col).over(wl).alias(lname))
            totals.append(F.sum(col).alias(tname))
            carries.append(F.sum(tname).over(wc).alias(cname))
            finals.append(F.when(F.col(lname).isNull(), F.col(cname))
                          .otherwise(F.col(lname) + F.coalesce(F.col(cname), F.lit(0)))
                          .alias(name))
        elif kind == "count":
            local.append(F.count(col).over(wl).alias(lname))
            totals.append(F.count(col).alias(tname))
            carries.append(F.sum(tname).over(wc).alias(cname))
            finals.append((F.col(lname) + F.coalesce(F.col(cname), F.lit(0))).alias(name))
        elif kind in ("max", "min"):
            fn = F.max if kind == "max" else F.min
            pick = F.greatest if kind == "max" else F.least
            local.append(fn(col).over(wl).alias(lname))
            totals.append(fn(col).alias(tname))
            carries.append(fn(tname).over(wc).alias(cname))
            finals.append(pick(F.col(lname), F.col(cname)).alias(name))
        elif kind == "last":
            stamp = F.when(col.isNotNull(), F.col(order[0]) if len(order) == 1 else F.struct(*order))
            local.append(F.last(col, ignorenulls=True).over(wl).alias(lname))
            totals.append(F.struct(F.max(stamp).alias("at"), F.max_by(col, stamp).alias("v")).alias(tname))
            carries.append(F.max(tname).over(wc).alias(cname))
            finals.append(F.coalesce(F.col(lname), F.col(cname)["v"]).alias(name))
        else:
            raise ValueError(f"unknown running aggregate {kind!r}")
    with_local = d.select("*", *local)
    chunk_table = d.groupBy(*keys, "_chunk").agg(*totals)
    carry = chunk_table.select(*keys, "_chunk", *carries)
    joined = with_local.join(carry, [*keys, "_chunk"], "left")
    return joined.select(*df.columns, *finals)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              name: str = "_pos", chunk_seconds: int = DAY) -> DataFrame:
    """Add the 0-based position of each row within its key in ``order``."""
    counted = running(df, keys, order, {name: ("count", F.lit(1))}, chunk_seconds)
    return counted.withColumn(name, F.col(name) - 1)


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             cols: dict[str, Column], chunk_seconds: int = DAY) -> DataFrame:
    """Add the values ``cols`` take on the previous row of the same key.

    Output columns are named by the keys of ``cols``; they are NULL on the
    first row of each key.  ``order`` must order each key's rows uniquely.
    """
    keys, order = list(keys), list(order)
    d = _chunked(df, order, chunk_seconds)
    payload = F.struct(*[c.alias(n) for n, c in cols.items()])
    stamped = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)],
                       payload.alias("p"))
    wl = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    with_local = d.withColumn("_lp", F.lag(payload).over(wl))
    last_per_chunk = d.groupBy(*keys, "_chunk").agg(F.max(stamped).alias("_last"))
    carry = last_per_chunk.select(
        *keys, "_chunk",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))["p"].alias("_cp"))
    joined = with_local.join(carry, [*keys, "_chunk"], "left")
    prev = F.coalesce(F.col("_lp"), F.col("_cp"))
    return joined.select(*df.columns, *[prev[n].alias(n) for n in cols])


def trailing(df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int,
             build: Callable[[Window, list[str]], dict[str, Column] | list[dict[str, Column]]], block_rows: int = 4096,
             chunk_seconds: int = DAY, pos: str = "_pos") -> DataFrame:
    """Evaluate window expressions that look back at most ``lookback`` rows.

    Rows are numbered within their key and cut into blocks of ``block_rows``
    positions; each block also receives a copy of the ``lookback`` rows before
    it, so that frames such as ``rowsBetween(-5, 0)`` and ``lag(x, k)`` see the
    same rows as over the whole key.  ``build(w, part)`` returns the named
    columns to compute with window spec ``w`` (partitioned by ``part``, the
    key and block columns, ordered by position); a builder may order other
    specs over ``part`` by time, and expressions may build on earlier ones, as
    long as the total look-back stays within ``lookback`` rows.  A builder may also
    return a list of such dicts; the columns of one are then computed in one pass
    over the rows and build only on those of earlier dicts.  The position is kept as
    ``pos``.
    """
    if lookback > block_rows:
        block_rows = lookback
    keys = list(keys)
    numbered = df if pos in df.columns else positions(df, keys, order, pos, chunk_seconds)
    p = F.col(pos)
    block = F.floor(p / block_rows).cast("long")
    own = numbered.withColumn("_block", block).withColumn("_halo", F.lit(False))
    halo = (numbered.where(F.pmod(p, F.lit(block_rows)) >= block_rows - lookback)
            .withColumn("_block", block + 1).withColumn("_halo", F.lit(True)))
    both = own.unionByName(halo) if lookback > 0 else own
    part = [*keys, "_block"]
    w = Window.partitionBy(*part).orderBy(pos)
    out, built = both, build(w, part)
    for together in built if isinstance(built, list) else [{name: col} for name, col in built.items()]:
        out = out.withColumns(together)
    return out.where(~F.col("_halo")).drop("_block", "_halo")


def smoothed(df: DataFrame, keys: Sequence[str], order: str,
             specs: dict[str, tuple[float, Column]], chunk_seconds: int = DAY) -> DataFrame:
    """Add exponential averages ``y = (1 - alpha) * y_previous + alpha * x`` per key.

    ``specs`` maps an output name to ``(alpha, x)``.  An average starts with the
    key's first value that isn't NULL, exactly as it is, and is NULL before it;
    later NULLs leave it unchanged.

    What a chunk adds to an average is a weighted sum, so built-in aggregates
    give one row per key and chunk.  The value that enters each chunk comes from
    these, and one pandas pass over the rows then averages every chunk from its
    entering value on.
    """
    keys, names, alphas = list(keys), list(specs), [alpha for alpha, _ in specs.values()]
    d = _chunked(df, [order], chunk_seconds).withColumns(
        {f"_x{i}": x.cast("double") for i, (_, x) in enumerate(specs.values())})
    later = (Window.partitionBy(*keys, "_chunk").orderBy(F.col(order).desc())
             .rowsBetween(_UNBOUNDED, _CURRENT))
    weighted, ends = [], []
    for i, alpha in enumerate(alphas):
        x = F.col(f"_x{i}")
        weight = alpha * F.pow(F.lit(1.0 - alpha), F.count(x).over(later) - 1)
        weighted.append((x * weight).alias(f"_w{i}"))
        ends += [F.coalesce(F.sum(f"_w{i}"), F.lit(0.0)).alias(f"_added{i}"),
                 F.count(x).alias(f"_n{i}"),
                 F.min(F.when(x.isNotNull(), F.struct(order, x.alias("x"))))["x"].alias(f"_first{i}")]
    chunks = d.select("*", *weighted).groupBy(*keys, "_chunk").agg(*ends)

    def entering(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        out = pdf[[*keys, "_chunk"]].copy()
        for i, alpha in enumerate(alphas):
            y, values = np.nan, []
            for added, n, first in zip(pdf[f"_added{i}"], pdf[f"_n{i}"], pdf[f"_first{i}"], strict=True):
                values.append(y)
                y = added + (1.0 - alpha) ** n * (first if np.isnan(y) else y)
            out[f"_y{i}"] = values
        return out

    carried = T.StructType([*chunks.select(*keys, "_chunk").schema.fields,
                            *[T.StructField(f"_y{i}", T.DoubleType()) for i in range(len(alphas))]])
    carry = chunks.groupBy(*keys).applyInPandas(entering, carried)
    result = T.StructType([*df.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        for i, (name, alpha) in enumerate(zip(names, alphas, strict=True)):
            values = pd.Series(np.append(pdf[f"_y{i}"].iloc[0], pdf[f"_x{i}"]).astype(float))
            pdf[name] = values.ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()[1:]
        return pdf[result.names]

    return d.join(carry, [*keys, "_chunk"], "left").groupBy(*keys, "_chunk").applyInPandas(average, result)
