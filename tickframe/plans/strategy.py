"""Strategy backtests: the close-above-SMA rule on bars built from trade
prints (hourly by default) or on clean vendor minute bars, and a grid over
the stored strategy settings.

Default parameters of the described strategy job: a 6-bar SMA, a fixed size
of 10, a stop 12.5 % below the entry price and 10,000,000 of starting cash
per instrument.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.operators import prints as P
from tickframe.operators import strategy as S
from tickframe.plans import bars as bar_plans
from tickframe.plans import prints as print_plans
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table

SMA_ROWS = 6
SIZE = 10.0
STOP_PCT = 0.125
INITIAL = 10_000_000.0
KEY = ["symbol"]
HOURLY_CHUNK = 60 * series.DAY


def hourly_signals(spark: SparkSession, root: str, bars: DataFrame | None = None) -> DataFrame:
    """Signals on the store's hourly bars; ``bars`` are these, where a job already has them."""
    bars = (print_plans.ohlc_bars_hourly(spark, root) if bars is None else bars).select(
        "symbol", "bar_start", "open", "high", "low", "close")
    return materialize(S.signals(bars, KEY, SMA_ROWS, chunk_seconds=HOURLY_CHUNK))


def _trades(sig: DataFrame) -> DataFrame:
    return materialize(S.trades(sig, KEY, F.lit(STOP_PCT)))


def _balances(sig: DataFrame, trade_table: DataFrame, chunk: int = HOURLY_CHUNK) -> DataFrame:
    return materialize(S.balances(sig, trade_table, KEY, F.lit(SIZE), F.lit(INITIAL), chunk))


def strategy_signals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars with SMA, signal, hold, entry and trade number."""
    return hourly_signals(spark, root)


def strategy_orders(spark: SparkSession, root: str, bars: DataFrame | None = None) -> DataFrame:
    """Entries, exits and stop-losses of the hourly strategy."""
    return S.orders(_trades(hourly_signals(spark, root, bars)), KEY, F.lit(SIZE))


def stop_losses(spark: SparkSession, root: str) -> DataFrame:
    """The executed stop-losses with their entries."""
    return S.stop_losses(_trades(hourly_signals(spark, root)), KEY)


def _hourly_balances(spark: SparkSession, root: str) -> DataFrame:
    sig = hourly_signals(spark, root)
    return _balances(sig, _trades(sig))


def balance_series(spark: SparkSession, root: str) -> DataFrame:
    """Balance per bar, marked to the close."""
    return _hourly_balances(spark, root).drop("initial")


def strategy_result(spark: SparkSession, root: str) -> DataFrame:
    """Ending balance and result per instrument."""
    return S.final_balance(_hourly_balances(spark, root), KEY)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall from the running peak per instrument."""
    return S.max_drawdown(_hourly_balances(spark, root), KEY, HOURLY_CHUNK)


def trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One line per round trip."""
    sig = hourly_signals(spark, root)
    return S.ledger(_trades(sig), sig, KEY, F.lit(SIZE))


def trade_stats(spark: SparkSession, root: str) -> DataFrame:
    """Win rate, profit factor and stops per instrument."""
    return S.trade_stats(trade_ledger(spark, root), KEY)


def drawdown_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every drawdown episode per instrument."""
    return S.drawdown_periods(_hourly_balances(spark, root), KEY, HOURLY_CHUNK)


def equity_daily(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balance per instrument."""
    return S.equity_daily(_hourly_balances(spark, root), KEY)


def portfolio_balance(spark: SparkSession, root: str) -> DataFrame:
    """Total balance of all accounts at every bar time."""
    return S.portfolio_balance(_hourly_balances(spark, root), INITIAL, HOURLY_CHUNK)


def buy_and_hold(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark: buy 10 on the first hourly bar and hold."""
    return S.buy_and_hold(print_plans.ohlc_bars_hourly(spark, root), SIZE, INITIAL)


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio of daily balance returns."""
    return S.sharpe_ratio(equity_daily(spark, root), INITIAL)


def summary(bal: DataFrame, trade_table: DataFrame, keys: list[str],
            chunk: int = HOURLY_CHUNK) -> DataFrame:
    """Per key: ending balance, result, drawdown, order and stop counts."""
    counts = (trade_table.groupBy(*keys)
              .agg((F.count(F.lit(1)) + F.count("exit_action")).alias("orders"),
                   F.count(F.when(F.col("exit_action") == "STOP", 1)).alias("stops")))
    result = S.final_balance(bal, keys).drop("last_bar")
    dd = S.max_drawdown(bal, keys, chunk)
    return (result.join(dd, keys).join(counts, keys, "left")
            .select(*keys, "ending_balance", "result", "max_drawdown", "max_drawdown_ratio",
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("stops", F.lit(0)).cast("long").alias("stops")))


def _run_and_write(spark: SparkSession, sig: DataFrame, output_path: str, chunk: int,
                   write_stops: bool) -> DataFrame:
    trade_path = f"{output_path}/trades"
    S.trades(sig, KEY, F.lit(STOP_PCT)).write.mode("errorifexists").parquet(trade_path)
    trade_table = spark.read.parquet(trade_path)
    S.orders(trade_table, KEY, F.lit(SIZE)).write.mode("errorifexists").parquet(
        f"{output_path}/orders")
    if write_stops:
        S.stop_losses(trade_table, KEY).write.mode("errorifexists").parquet(
            f"{output_path}/stop_losses")
    bal_path = f"{output_path}/balances"
    S.balances(sig, trade_table, KEY, F.lit(SIZE), F.lit(INITIAL), chunk).write.mode("errorifexists").parquet(bal_path)
    bal = spark.read.parquet(bal_path)
    summary_path = f"{output_path}/summary"
    summary(bal, trade_table, KEY, chunk).write.mode("errorifexists").parquet(summary_path)
    return spark.read.parquet(summary_path)


def backtest_job(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """The described strategy job on hourly bars built from trade prints.

    Writes the trade table, the order log, the executed stop-losses, the
    balance history and the per-instrument summary as Parquet tables under
    ``output_path`` (a fresh folder under the checkpoint root by default) and
    returns the summary read back.  Each step reads the table the previous one
    wrote, so lineage stays short and a lost executor recomputes one step.
    """
    output_path = output_path or fresh_dir(spark, "backtest_job")
    return _run_and_write(spark, hourly_signals(spark, root), output_path, HOURLY_CHUNK, True)


def vendor_backtest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """The same strategy on clean vendor one-minute bars; writes the order log
    and the balance history and returns the per-instrument summary."""
    output_path = output_path or fresh_dir(spark, "vendor_backtest")
    bars = bar_plans.clean(spark, root).select("symbol", "bar_start", "open", "high", "low",
                                               "close")
    sig = materialize(S.signals(bars, KEY, SMA_ROWS, chunk_seconds=series.DAY))
    return _run_and_write(spark, sig, output_path, series.DAY, False)


GRID_KEY = ["strategy_id", "symbol"]


def _grid_parameters(spark: SparkSession, root: str) -> dict[int, list[tuple[int, int]]]:
    """Active settings as ``{bar_seconds: [(strategy_id, sma_rows), ...]}``.

    The settings table is a small, fixed configuration table.  Its ids and
    two integer parameters are read because a bar length and a window frame's
    length are part of the plan; every other setting stays in DataFrames.
    """
    rows = (read_table(spark, root, "strategies").where(F.col("active"))
            .select("strategy_id", "bar_seconds", "sma_rows").collect())
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for r in rows:
        groups[int(r["bar_seconds"])].append((int(r["strategy_id"]), int(r["sma_rows"])))
    return dict(groups)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a new folder, so that its size is known and few columns can be read."""
    path = f"{fresh_dir(df.sparkSession, 'grid')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def grid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Prices of bars whose length divides those of all active settings, with the
    days of their first and last print.

    After de-duplication the prints of a bar are spread over all tasks, so adding up
    parts of it there saves nothing; each bar's prints are brought together first.
    """
    start = P.epoch_bucket(F.col("ts"), math.gcd(*_grid_parameters(spark, root))).alias("_start")
    prints = print_plans.print_clean(spark, root, print_plans.BAR_INPUT).select("*", start).repartition("symbol", "_start")
    bars = P.to_bars(prints, F.col("_start"), first_day=F.to_date(F.min("ts")), last_day=F.to_date(F.max("ts")))
    return _stored(bars.select("symbol", "bar_start", *S.PRICE, "first_day", "last_day"), "bars")


def grid_trades(spark: SparkSession, root: str, short: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Signals and trades of every active setting and applicable symbol.

    Returns ``(signals, trades)`` keyed by ``strategy_id, symbol``.  Clean
    prints are added up once, into the ``short`` bars of ``grid_bars``.  Signals
    and trade numbers depend only on bar length and SMA length, so they are
    computed and stored once per instrument; each bar is then copied to the
    settings that use it as it is read, keeping only the named symbol for settings
    that name one.
    """
    params = _grid_parameters(spark, root)
    settings = F.broadcast(read_table(spark, root, "strategies").where(F.col("active")).select(
        "strategy_id", F.col("symbol").alias("_only"), "sma_rows", "size", "stop_pct", "initial_balance"))
    short = (grid_bars(spark, root) if short is None else short).select("symbol", "bar_start", *S.PRICE)
    copies = []
    for seconds, group in sorted(params.items()):
        lengths, chunk = [n for _, n in group], max(series.DAY, 1440 * seconds)
        bars = short if seconds == math.gcd(*params) else P.longer_bars(short, seconds)
        variants = _stored(S.signal_variants(bars, KEY, lengths, chunk), f"signals_{seconds}")
        before = _stored(S.entries_before(variants, KEY, lengths), f"entries_{seconds}")
        numbered = S.number_variants(variants, KEY, lengths, before)
        ids = F.explode(F.array(*[F.lit(i).cast("long") for i, _ in group])).alias("strategy_id")
        spread = (numbered.select("*", ids).join(settings, "strategy_id")
                  .where(F.col("_only").isNull() | (F.col("_only") == F.col("symbol"))))
        copies.append(S.pick_variant(spread, F.col("sma_rows"), lengths))
    sig = reduce(DataFrame.unionByName, copies)
    return sig, _stored(S.trades(sig, GRID_KEY, F.col("stop_pct")), "trades")


def grid_balances(spark: SparkSession, root: str, short: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(balances, trades)`` of every active setting and applicable symbol.  The
    balances are worked out as they are read; store what is read more than once."""
    sig, t = grid_trades(spark, root, short)
    return S.balances(sig, t, GRID_KEY, F.col("size"), F.col("initial_balance"), series.DAY), t


def strategy_grid(spark: SparkSession, root: str) -> DataFrame:
    """Ending balance, result, drawdown, orders and stops per active setting
    and instrument it applies to."""
    bal, trade_table = grid_balances(spark, root)
    bal = _stored(bal.select(*GRID_KEY, "bar_start", "balance", "initial"), "balances")
    return summary(bal, trade_table, GRID_KEY, series.DAY)


def strategy_grid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every round trip of every active setting and instrument it applies to:
    entry, exit, how it ended and profit at the setting's size."""
    _, trade_table = grid_trades(spark, root)
    size = read_table(spark, root, "strategies").select("strategy_id", "size")
    pnl = (F.col("exit_price") - F.col("entry_price")) * F.col("size")
    return (trade_table.join(size, "strategy_id")
            .select("strategy_id", "symbol", "trade_id", "entry_time", "entry_price",
                    "stop_price", "exit_time", "exit_price", "exit_action", pnl.alias("pnl")))


def walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward selection over the settings grid, week by week.

    Each setting runs continuously over the whole history.  Its weekly return
    is the sum of its balance changes in a UTC week (Monday to Sunday) divided
    by its initial balance.  For every instrument and week, the setting with
    the best return in the previous week (ties to the smaller id) is chosen,
    and its return in the current week is reported next to the average of
    all settings that week.
    """
    bal, _ = grid_balances(spark, root)
    initial = (read_table(spark, root, "strategies")
               .select("strategy_id", "initial_balance"))
    weekly = (materialize(bal.withColumn("week_start", F.date_trunc("week", "bar_start"))
                          .groupBy("strategy_id", "symbol", "week_start")
                          .agg(F.sum("change").alias("_pnl")))
              .join(initial, "strategy_id")
              .withColumn("week_return", F.col("_pnl") / F.col("initial_balance")))
    prev_week = weekly.select("strategy_id", "symbol",
                              (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).alias("week_start"),
                              F.col("week_return").alias("train_return"))
    both = weekly.join(prev_week, ["strategy_id", "symbol", "week_start"])
    best = (both.groupBy("symbol", "week_start")
            .agg(F.max(F.struct(F.col("train_return"), -F.col("strategy_id"),
                                F.col("week_return"), F.col("strategy_id").alias("id")))
                 .alias("_b"),
                 F.avg("week_return").alias("mean_test_return"),
                 F.count(F.lit(1)).alias("candidates")))
    return best.select("symbol", "week_start", F.col("_b.id").alias("strategy_id"),
                       F.col("_b.train_return").alias("train_return"),
                       F.col("_b.week_return").alias("test_return"), "mean_test_return",
                       "candidates")


# Reference SQL (DuckDB dialect, tables registered as views under their
# names): the signal rows stated directly, used by the tests.

def _signals_sql() -> str:
    from tickframe.plans.prints import HOURLY_BARS_SQL

    return f"""
SELECT symbol, bar_start, open, high, low, close, sma, signal, hold, entry,
       sum(CAST(entry AS BIGINT)) OVER (PARTITION BY symbol ORDER BY bar_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trade_id
FROM (SELECT *, hold AND NOT coalesce(lag(hold) OVER w, false) AS entry
      FROM (SELECT *, coalesce(lag(signal) OVER w, false) AS hold
            FROM (SELECT *, coalesce(CAST(close AS DECIMAL(26, 12)) * 6 > dsum, false)
                              AS signal
                  FROM (SELECT symbol, bar_start, open, high, low, close,
                               CASE WHEN row_number() OVER w >= 6 THEN avg(close) OVER (
                                 PARTITION BY symbol ORDER BY bar_start
                                 ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS sma,
                               CASE WHEN row_number() OVER w >= 6
                                 THEN sum(CAST(close AS DECIMAL(26, 12))) OVER (
                                 PARTITION BY symbol ORDER BY bar_start
                                 ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS dsum
                        FROM ({HOURLY_BARS_SQL})
                        WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)))
            WINDOW w AS (PARTITION BY symbol ORDER BY bar_start))
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_start))
"""


HOURLY_SMA_SIGNALS_SQL = _signals_sql()
