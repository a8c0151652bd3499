"""Approximate aggregates within their error bounds, and the walk-forward
selection against a direct pandas computation over the grid balances."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tickframe.plans import prints as PP
from tickframe.plans import strategy as P
from tickframe.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_size_quantiles_within_rank_error(spark, root):
    exact = PP.print_clean(spark, root, ["symbol"]).toPandas()
    got = PP.trade_size_quantiles(spark, root).toPandas().set_index("symbol")
    for symbol, grp in exact.groupby("symbol"):
        q = np.sort(grp.qty.to_numpy())
        n = len(q)
        row = got.loc[symbol]
        assert row["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = row[col]
            below = np.searchsorted(q, v, side="left")
            at_most = np.searchsorted(q, v, side="right")
            assert below <= p * n + 0.01 * n and at_most >= p * n - 0.01 * n, (symbol, col)
        assert q[0] <= row["p50"] <= row["p90"] <= row["p99"] <= q[-1]


def test_distinct_prices_within_five_percent(spark, root):
    exact = PP.print_clean(spark, root, ["symbol", "ts"]).toPandas()
    exact["day"] = exact.ts.dt.date
    want = exact.groupby(["symbol", "day"]).agg(prints=("price", "size"),
                                                 distinct=("price", "nunique"))
    got = PP.approx_distinct_prices(spark, root).toPandas().set_index(["symbol", "day"])
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got.loc[key, "prints"] == row.prints
        assert abs(got.loc[key, "distinct_prices_est"] - row.distinct) <= 0.05 * row.distinct


def test_walk_forward_picks_the_best_previous_week(spark, root):
    bal, _ = P.grid_balances(spark, root)
    b = bal.toPandas()
    init = read_table(spark, root, "strategies").toPandas().set_index("strategy_id")
    b["week"] = b.bar_start.dt.to_period("W-SUN").dt.start_time
    weekly = b.groupby(["strategy_id", "symbol", "week"]).change.sum().reset_index()
    weekly["ret"] = weekly.change / weekly.strategy_id.map(init.initial_balance)
    lookup = weekly.set_index(["strategy_id", "symbol", "week"]).ret
    got = P.walk_forward(spark, root).toPandas()
    expected = 0
    for (symbol, week), grp in weekly.groupby(["symbol", "week"]):
        prev = week - pd.Timedelta(days=7)
        cands = [(lookup[(s, symbol, prev)], -s, s) for s in grp.strategy_id
                 if (s, symbol, prev) in lookup.index]
        if not cands:
            continue
        expected += 1
        best = max(cands)
        row = got[(got.symbol == symbol) & (got.week_start == week)].iloc[0]
        assert row.strategy_id == best[2]
        assert row.train_return == pytest.approx(best[0], abs=1e-15)
        assert row.test_return == pytest.approx(lookup[(best[2], symbol, week)], abs=1e-15)
        assert row.candidates == len(cands)
    assert len(got) == expected
