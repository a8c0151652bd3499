"""Chunked series helpers against a direct pandas computation.

Chunks of a few seconds and blocks of a few rows force every boundary case:
empty chunks, single-row chunks and frames reaching across several chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tickframe.functions import series


def _frame(spark, rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"])
    df = spark.createDataFrame(pdf.astype({"t": "int64", "x": "float64"}))
    return df.withColumn("ts", F.timestamp_seconds("t")), pdf.sort_values(["k", "t"])


series_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400),
              st.floats(-100, 100, allow_nan=False)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None)
@given(series_rows)
def test_running_previous_trailing_match_pandas(spark, rows):
    df, pdf = _frame(spark, rows)
    run = series.running(df, ["k"], ["ts"], {"s": ("sum", F.col("x")), "m": ("max", F.col("x")),
                                             "n": ("count", F.col("x")),
                                             "l": ("last", F.when(F.col("x") > 0, F.col("x")))},
                         chunk_seconds=7)
    prev = series.previous(df, ["k"], ["ts"], {"p": F.col("x")}, chunk_seconds=7)

    def build(w, part):
        return {"avg3": F.when(F.col("_pos") >= 2, F.avg("x").over(w.rowsBetween(-2, 0))),
                "lag2": F.lag("x", 2).over(w)}

    trail = series.trailing(df, ["k"], ["ts"], 2, build, block_rows=3, chunk_seconds=7)
    got_run = run.toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    got_prev = prev.toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    got_trail = trail.toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    g = pdf.reset_index(drop=True).groupby("k")["x"]
    np.testing.assert_allclose(got_run["s"], g.cumsum(), rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got_run["m"], g.cummax())
    np.testing.assert_array_equal(got_run["n"], g.cumcount() + 1)
    last_pos = pdf.reset_index(drop=True).assign(
        y=lambda d: d["x"].where(d["x"] > 0)).groupby("k")["y"].ffill()
    np.testing.assert_allclose(got_run["l"].astype(float), last_pos.astype(float))
    np.testing.assert_allclose(got_prev["p"].astype(float), g.shift(1).astype(float))
    avg3 = g.rolling(3).mean().reset_index(level=0, drop=True).sort_index()
    np.testing.assert_allclose(got_trail["avg3"].astype(float), avg3.astype(float),
                               rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got_trail["lag2"].astype(float), g.shift(2).astype(float))
    np.testing.assert_array_equal(got_trail["_pos"], g.cumcount())


@settings(max_examples=5, deadline=None)
@given(series_rows, st.floats(0.05, 0.95))
def test_smoothed_is_the_recurrence(spark, rows, alpha):
    df, pdf = _frame(spark, rows)
    out = series.smoothed(df, ["k"], "ts", {"ema": (alpha, F.col("x"))}, chunk_seconds=11)
    got = out.toPandas().sort_values(["k", "t"]).reset_index(drop=True)
    want = []
    for _, grp in pdf.groupby("k", sort=True):
        y = None
        for v in grp["x"]:
            y = v if y is None else alpha * v + (1 - alpha) * y
            want.append(y)
    np.testing.assert_allclose(got["ema"], want, rtol=1e-9, atol=1e-9)
