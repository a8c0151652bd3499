"""Exported numbers against a direct implementation of the Java notation:
shortest round-trip digits, at least one fractional digit, scientific form
from 1e7 up and below 1e-3."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.functions.literals import java_double_text
from tickframe.operators import ticks as T
from tickframe.plans import ticks


def java_text(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exponent = repr(abs(x)).partition("e")
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    point = len(whole) + (int(exponent) if exponent else 0) - (len(whole + frac) - len(digits))
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_edge_values(spark):
    values = [4.0, 8635.0, 1e7, 9999999.0, 1e-3, 9.9e-4, 1e-4, -0.0, 0.1 + 0.2, 1e22,
              123456789.125, float("nan"), float("inf"), float("-inf"), 2e-3, -1e-5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(java_double_text(F.col("v"))).collect()]
    assert got == [java_text(v) for v in values]


def test_every_exported_price(spark):
    root = os.path.join(data_dir(), "sf0.01")
    kept = T.parse_ticks(ticks.tick_lines(spark, root))
    prices = kept.select(F.explode(F.array("open", "high", "low", "close")).alias("v")).distinct()
    rows = prices.select("v", java_double_text(F.col("v")).alias("s")).collect()
    assert rows and all(r["s"] == java_text(r["v"]) for r in rows)
    lines = ticks.tick_export(spark, root).join(
        kept.select("path", "line_no", "timestamp", "open", "high", "low", "close"),
        ["path", "line_no"]).collect()
    for r in lines:
        want = ",".join([str(r["timestamp"])] + [java_text(r[c]) for c in
                                                 ("open", "high", "low", "close")])
        assert r["line"] == want
