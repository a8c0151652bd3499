"""Backtests beyond a fixed size per instrument: a shared account, rules on other
indicators, trailing stops, the fills that orders would have got, and how much of a
drawdown was luck.

Those that don't say otherwise run on hourly bars built from trade prints.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.operators import accounts, fills, resampling, rotation, rules, selection, trailing_stop
from tickframe.operators import strategy as S
from tickframe.plans import bars as bar_plans
from tickframe.plans import prints as print_plans
from tickframe.plans import strategy as P
from tickframe.plans.jobs import write_new
from tickframe.session import fresh_dir, materialize
from tickframe.sources.tables import read_table

#: Cash that each shared account starts with, and the share that an entry invests.
ACCOUNT_CASH, ACCOUNT_SHARE = 100_000.0, 0.1


def quote_currencies(spark: SparkSession, root: str) -> DataFrame:
    """``(symbol, quote_ccy)`` of every listed symbol, by its smallest instrument id."""
    return (read_table(spark, root, "instruments").groupBy("symbol")
            .agg(F.min(F.struct("instrument_id", "quote_ccy"))["quote_ccy"].alias("quote_ccy")))


def account_backtest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """The hourly close-above-SMA strategy with one account per quote currency.

    Writes the order log with the units traded, the balance history and a summary
    per account (ending balance, result, drawdown) under ``output_path``, and returns
    the balance history.
    """
    output_path = output_path or fresh_dir(spark, "account_backtest")
    sig, currencies = P.hourly_signals(spark, root), quote_currencies(spark, root)
    log = S.orders(S.trades(sig, P.KEY, F.lit(P.STOP_PCT)), P.KEY).join(currencies, "symbol")
    orders = write_new(spark, accounts.size_orders(log, "quote_ccy", ACCOUNT_SHARE, ACCOUNT_CASH), f"{output_path}/orders")
    history = accounts.account_balances(sig.join(currencies, "symbol"), orders, "quote_ccy", ACCOUNT_CASH, P.HOURLY_CHUNK)
    balances = write_new(spark, history, f"{output_path}/balances")
    fall = F.col("peak") - F.col("balance")
    write_new(spark, balances.groupBy("quote_ccy").agg(
        F.max(F.struct("bar_start", "balance"))["balance"].alias("ending_balance"), F.max(fall).alias("max_drawdown"),
        F.max(fall / F.col("peak")).alias("max_drawdown_ratio")).withColumn("result", F.col("ending_balance") - ACCOUNT_CASH),
        f"{output_path}/summary")
    return balances


def indicator_rules_backtest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Compare four strategies on RSI, MACD, Bollinger bands and breakouts.

    Size, stop and starting cash are those of the strategy job.  Writes the order log
    of every rule and the summary per rule and symbol, and returns the summary.
    """
    output_path = output_path or fresh_dir(spark, "indicator_rules")
    bars = materialize(print_plans.ohlc_bars_hourly(spark, root).select("symbol", "bar_start", "open", "high", "low", "close"))
    sig = materialize(rules.rule_signals(bars, P.HOURLY_CHUNK))
    trades = write_new(spark, S.trades(sig, rules.KEY, F.lit(P.STOP_PCT)), f"{output_path}/trades")
    write_new(spark, S.orders(trades, rules.KEY, F.lit(P.SIZE)), f"{output_path}/orders")
    balances = materialize(S.balances(sig, trades, rules.KEY, F.lit(P.SIZE), F.lit(P.INITIAL), P.HOURLY_CHUNK))
    return write_new(spark, P.summary(balances, trades, rules.KEY, P.HOURLY_CHUNK), f"{output_path}/summary")


def order_fills(spark: SparkSession, root: str) -> DataFrame:
    """The average price at which the strategy's orders would have been filled.

    Bars, orders and fills all take prints by symbol and hour, so the clean prints are
    laid out that way once, on the executors' disks.
    """
    by_hour = ["symbol", F.date_trunc("hour", "ts")]
    tape = (print_plans.print_clean(spark, root, ["symbol", "ts", "print_id", "price", "qty"])
            .repartition(*by_hour).sortWithinPartitions(*by_hour).persist(StorageLevel.DISK_ONLY))
    try:
        bars = materialize(print_plans.ohlc_bars_hourly(spark, root, tape))
        return fills.fill_orders(P.strategy_orders(spark, root, bars), tape, P.SIZE)
    finally:
        tape.unpersist()


#: How far the trailing stop is below the highest price since entry.
TRAILING_STOP = 0.015625


def trailing_stop_backtest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Let profits run: enter on clean vendor bars when the close rises above its
    average, and leave only through a stop that follows the highest price.

    Writes the trades, the balance history and a summary per symbol under
    ``output_path``, and returns the trades.
    """
    output_path = output_path or fresh_dir(spark, "trailing_stop")
    bars = bar_plans.clean(spark, root).select("symbol", "bar_start", "open", "high", "low", "close")
    held = materialize(trailing_stop.follow(S.signals(bars, P.KEY, P.SMA_ROWS, chunk_seconds=series.DAY), TRAILING_STOP, P.SIZE))
    balances = write_new(spark, trailing_stop.balances(held, P.INITIAL), f"{output_path}/balances")
    summary = S.final_balance(balances, P.KEY).join(S.max_drawdown(balances, P.KEY, series.DAY), P.KEY)
    write_new(spark, summary, f"{output_path}/summary")
    return write_new(spark, trailing_stop.trades(held, P.SIZE), f"{output_path}/trades")


def drawdown_confidence(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """How far the strategy's maximum drawdown could have differed by luck."""
    return resampling.drawdown_range(P.balance_series(spark, root), seed=seed)


def rotation_backtest(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Each day hold the three instruments that rose most over the past week, with one
    account per quote currency.

    Writes the daily history and a summary per account under ``output_path``, and
    returns the history.
    """
    output_path = output_path or fresh_dir(spark, "rotation")
    prices = print_plans.daily_bars(spark, root).select("symbol", "day", F.col("vwap").alias("price")).join(quote_currencies(spark, root), "symbol")
    history = write_new(spark, rotation.rotate(materialize(prices), "quote_ccy", initial=ACCOUNT_CASH), f"{output_path}/history")
    dated = history.select("quote_ccy", F.col("day").cast("timestamp").alias("bar_start"), "balance", F.lit(ACCOUNT_CASH).alias("initial"))
    summary = S.final_balance(dated, ["quote_ccy"]).join(S.max_drawdown(dated, ["quote_ccy"], 3660 * series.DAY), "quote_ccy")
    write_new(spark, summary, f"{output_path}/summary")
    return history


def strategy_overfit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the best of the stored strategy settings is skill or luck, per symbol.

    Profits are per unit of size, so settings of different sizes compare; those
    without a size are left out.
    """
    bars = P.grid_bars(spark, root)
    balances, _ = P.grid_balances(spark, root, bars)
    sizes = read_table(spark, root, "strategies").where("size > 0").select("strategy_id", "size")
    days = bars.agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
    earned = balances.join(sizes, "strategy_id").select("strategy_id", "symbol", "bar_start", (F.col("change") / F.col("size")).alias("profit"))
    return selection.selection_luck(materialize(selection.block_profits(earned, days, 8)))
