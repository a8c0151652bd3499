"""Rule-based long-only strategies evaluated as table operations.

Rules, for each key (a symbol, or a strategy setting and a symbol):

1. ``signal`` = the rule on this bar (default ``close > sma``), false when the rule is NULL.  ``hold`` is the
   previous bar's signal: orders fill at the current bar's open, so nothing
   looks ahead.
2. ``entry`` when ``hold`` turns true; ``trade_id`` counts entries.
3. BUY ``size`` at the entry bar's open; ``stop_price = open * (1 - stop_pct)``.
4. STOP on the first held bar (entry bar included) whose low reaches the stop,
   filled at ``least(open, stop_price)``; otherwise SELL at the open of the
   first bar of the trade with ``hold`` false.  No re-entry inside a trade.
5. Cash is the initial balance plus the cash flows so far; the balance marks
   an open position to the close.

A stop never changes when the next entry happens and the size never depends
on the balance, so every step is a window function or a grouped aggregate:
the series steps (lags, running counts and sums, running peaks) use the
chunked helpers of :mod:`tickframe.functions.series`, and trades are groups
``(key, trade_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import series

PRICE = ["open", "high", "low", "close"]


def _col(x) -> Column:
    """A parameter as a column: a column of per-key settings or a constant."""
    return x if isinstance(x, Column) else F.lit(x).cast("double")


#: Closes are added up as decimals with 12 places, so an average never depends on
#: the order of its rows, and that of equal closes is exactly their close.
EXACT = "decimal(26,12)"


def running_closes(w: Window) -> dict[str, Column]:
    """The exact sum and the number of closes up to each row.  Averages of any length
    are differences of these, so a long one costs no more than a short one."""
    close, before = F.col("close").cast(EXACT), w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {"_sum": F.sum(close).over(before), "_seen": F.count(close).over(before)}


def average_close(n: int, w: Window) -> Column:
    """Mean close of this and the ``n - 1`` previous rows, from ``running_closes``;
    NULL until ``n`` rows exist."""
    total = F.col("_sum") - F.coalesce(F.lag("_sum", n).over(w), F.lit(0).cast(EXACT))
    seen = F.col("_seen") - F.coalesce(F.lag("_seen", n).over(w), F.lit(0))
    return F.when((F.col("_pos") >= n - 1) & (seen > 0), (total.cast("decimal(36,12)") / F.lit(n)).cast("double"))


def signals(bars: DataFrame, keys: Sequence[str] = ("symbol",), sma_rows: int = 6,
            rule: Column | None = None, chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Bars with ``sma, signal, hold, entry, trade_id`` per key in bar order.

    ``sma`` is the mean close of this and the ``sma_rows - 1`` previous bars,
    NULL before that many exist.  ``rule`` is a boolean column over the bar
    and its ``sma``; by default it is close above the SMA.
    """
    keys = list(keys)
    carried = [c for c in bars.columns if c not in keys and c != "bar_start"]

    def build(w: Window, part: list[str]) -> dict[str, Column]:
        sig = F.col("signal")
        return {
            **running_closes(w),
            "sma": average_close(sma_rows, w),
            "signal": F.coalesce(F.col("close") > F.col("sma") if rule is None else rule, F.lit(False)),
            "hold": F.coalesce(F.lag(sig, 1).over(w), F.lit(False)),
            "entry": F.col("hold") & ~F.coalesce(F.lag(sig, 2).over(w), F.lit(False)),
        }

    flagged = series.trailing(bars, keys, ["bar_start"], sma_rows + 1, build,
                              chunk_seconds=chunk_seconds)
    numbered = series.running(flagged, keys, ["bar_start"],
                              {"trade_id": ("sum", F.col("entry").cast("long"))}, chunk_seconds)
    return numbered.select(*keys, "bar_start", *carried, "sma", "signal", "hold", "entry",
                           "trade_id")


def signal_variants(bars: DataFrame, keys: Sequence[str], sma_rows: Sequence[int],
                    chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Signals of the close-above-SMA rule for several SMA lengths in one pass.

    Adds ``sma_<n>, signal_<n>, hold_<n>, entry_<n>`` for each ``n``, and the
    previous bar's close as ``_last_close``; one trailing pass with the largest
    look-back evaluates them all.  The pass works on blocks of bars, so it also counts
    the entries in each ``_block``, for ``number_variants`` to add up.
    """
    keys, lengths = list(keys), sorted(set(sma_rows))

    def build(w: Window, part: list[str]) -> list[dict[str, Column]]:
        averages, signals, holds, entries = {}, {}, {}, {"_part": F.col("_block")}
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for n in lengths:
            sig, entry = F.col(f"signal_{n}"), ~F.col("_halo") & F.col(f"entry_{n}")
            averages[f"sma_{n}"] = average_close(n, w)
            signals[f"signal_{n}"] = F.coalesce(F.col("close") > F.col(f"sma_{n}"), F.lit(False))
            before, earlier = (F.coalesce(F.lag(sig, k).over(w), F.lit(False)) for k in (1, 2))
            holds |= {f"hold_{n}": before, f"entry_{n}": before & ~earlier}
            entries[f"_entries_{n}"] = F.count(F.when(entry, True)).over(so_far)
            entries[f"_entered_{n}"] = F.last(F.when(entry, F.col("open")), ignorenulls=True).over(so_far)
        return [running_closes(w) | {"_last_close": F.lag("close").over(w)}, averages, signals, holds, entries]

    return series.trailing(bars, keys, ["bar_start"], max(lengths) + 1, build,
                           chunk_seconds=chunk_seconds).drop("_pos", "_sum", "_seen").withColumnRenamed("_part", "_block")


def entries_before(variants: DataFrame, keys: Sequence[str], sma_rows: Sequence[int]) -> DataFrame:
    """One row per key and block of ``signal_variants``: for each SMA length, the entries
    in earlier blocks as ``_before_<n>`` and the price of the latest as ``_price_<n>``."""
    keys, lengths = list(keys), sorted(set(sma_rows))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals, carried = [], []
    for n in lengths:
        count, price = f"_entries_{n}", f"_entered_{n}"
        totals += [F.max(count).alias(count), F.max_by(price, F.when(F.col(price).isNotNull(), F.col("bar_start"))).alias(price)]
        carried += [F.sum(count).over(earlier).alias(f"_before_{n}"), F.last(price, ignorenulls=True).over(earlier).alias(f"_price_{n}")]
    return variants.groupBy(*keys, "_block").agg(*totals).select(*keys, "_block", *carried)


def number_variants(variants: DataFrame, keys: Sequence[str], sma_rows: Sequence[int],
                    before: DataFrame | None = None) -> DataFrame:
    """Number the trades of each SMA length as ``trade_id_<n>``, with the price at
    which the latest one was entered as ``_entry_price_<n>``.  ``before`` holds the
    ``entries_before`` each block; when stored, it is known to be small and joined in place."""
    before = entries_before(variants, keys, sma_rows) if before is None else before
    numbered, own = {}, ["_block"]
    for n in sorted(set(sma_rows)):
        numbered[f"trade_id_{n}"] = F.col(f"_entries_{n}") + F.coalesce(f"_before_{n}", F.lit(0))
        numbered[f"_entry_price_{n}"] = F.coalesce(f"_entered_{n}", f"_price_{n}")
        own += [f"{name}_{n}" for name in ("_entries", "_entered", "_before", "_price")]
    return variants.join(before, [*keys, "_block"], "left").withColumns(numbered).drop(*own)


#: What each SMA length has of its own.
VARIANT = ["sma", "signal", "hold", "entry", "trade_id", "_entry_price"]


def pick_variant(variants: DataFrame, length: Column, sma_rows: Sequence[int]) -> DataFrame:
    """Keep the columns of the SMA length in column ``length``, named as in ``VARIANT``."""
    lengths = sorted(set(sma_rows))
    own = {f"{name}_{n}" for n in lengths for name in VARIANT}
    return variants.select(*[c for c in variants.columns if c not in own], *[
        F.coalesce(*[F.when(length == n, F.col(f"{name}_{n}")) for n in lengths]).alias(name) for name in VARIANT])


def trades(sig: DataFrame, keys: Sequence[str] = ("symbol",),
           stop_pct: Column | float | None = 0.125) -> DataFrame:
    """One row per trade: entry bar and price, stop level, and how it ended.

    Returns ``*keys, trade_id, entry_time, entry_price, stop_price,
    exit_time, exit_price, exit_action`` (exit columns NULL while open).
    ``stop_pct`` may be a column of the signals (per-key settings); NULL means
    never stopped.  Signals that know their ``_entry_price`` are added up where
    they are; others first get it from the bar of their entry.
    """
    keys = list(keys)
    bars = sig.where(F.col("trade_id") > 0).dropna(subset=keys)
    if "_entry_price" not in sig.columns:
        entries = bars.where("entry").select(*keys, "trade_id", F.col("open").alias("_entry_price"))
        bars = bars.join(entries, [*keys, "trade_id"])
    bars = bars.withColumn("_stop", F.col("_entry_price") * (1 - _col(stop_pct)))
    breach = F.when(F.col("hold") & (F.col("low") <= F.col("_stop")), F.col("bar_start"))
    sell = F.when(~F.col("hold"), F.col("bar_start"))
    ended = bars.groupBy(*keys, "trade_id").agg(
        F.min("bar_start").alias("entry_time"), F.max("_entry_price").alias("entry_price"), F.max("_stop").alias("stop_price"),
        F.min(breach).alias("_stopped"), F.min_by("open", breach).alias("_stop_open"),
        F.min(sell).alias("_sold"), F.min_by("open", sell).alias("_sell_open"))
    stopped = F.col("_stopped").isNotNull()
    return ended.select(
        *keys, "trade_id", "entry_time", "entry_price", "stop_price",
        F.coalesce("_stopped", "_sold").alias("exit_time"),
        F.when(stopped, F.least("_stop_open", "stop_price")).otherwise(F.col("_sell_open")).alias("exit_price"),
        F.when(stopped, F.lit("STOP")).when(F.col("_sold").isNotNull(), F.lit("SELL")).alias("exit_action"))


def orders(trade_table: DataFrame, keys: Sequence[str] = ("symbol",),
           size: Column | float = 10.0) -> DataFrame:
    """The order log: a BUY per trade and its STOP or SELL when it ended."""
    keys = list(keys)
    t = trade_table.withColumn("size", _col(size).cast("double"))
    buys = t.select(*keys, F.col("entry_time").alias("bar_start"), "trade_id",
                    F.lit("BUY").alias("action"), F.col("entry_price").alias("price"), "size",
                    "stop_price")
    exits = t.where(F.col("exit_action").isNotNull()).select(
        *keys, F.col("exit_time").alias("bar_start"), "trade_id",
        F.col("exit_action").alias("action"), F.col("exit_price").alias("price"), "size",
        "stop_price")
    return buys.unionByName(exits)


def stop_losses(trade_table: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Executed stops with the entry they closed; ``gapped`` when the bar
    opened below the stop."""
    keys = list(keys)
    return (trade_table.where(F.col("exit_action") == "STOP")
            .select(*keys, "trade_id", "entry_time", "entry_price",
                    F.col("exit_time").alias("bar_start"), F.col("exit_price").alias("price"),
                    "stop_price", (F.col("exit_price") < F.col("stop_price")).alias("gapped")))


def balances(sig: DataFrame, trade_table: DataFrame, keys: Sequence[str] = ("symbol",),
             size: Column | float = 10.0, initial: Column | float = 10_000_000.0,
             chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Per bar: position after the bar's orders, cash, balance marked to the
    close, and change from the previous bar (from ``initial`` on the first).

    What earlier trades earned is added up over the trades, not over the bars, so
    each bar only needs its own trade and the previous close.
    """
    keys = list(keys)
    if "_last_close" not in sig.columns:
        sig = series.previous(sig, keys, ["bar_start"], {"_last_close": F.col("close")}, chunk_seconds)
    own = F.col("exit_price") - F.col("entry_price")
    t = series.running(trade_table.select(*keys, "trade_id", "entry_time", "entry_price", "exit_time", "exit_price"),
                       keys, ["entry_time"], {"_earned": ("sum", own)}, chunk_seconds)
    b = sig.select(*keys, "bar_start", "close", "_last_close", "trade_id", _col(size).cast("double").alias("_size"),
                   _col(initial).cast("double").alias("initial")).join(t, [*keys, "trade_id"], "left")
    now, none, size = F.col("bar_start"), F.lit(0.0), F.col("_size")
    running = F.col("entry_time").isNotNull() & (F.col("exit_time").isNull() | (now < F.col("exit_time")))
    before = F.coalesce("_earned", none) - F.coalesce(own, none)
    flat, invested = (F.col("initial") + F.coalesce(units * size, none) for units in (before, before - F.col("entry_price")))
    b = (b.withColumn("position", F.when(running, size).otherwise(none))
         .withColumn("cash", F.when(running, invested).otherwise(F.col("initial") + F.coalesce(F.col("_earned") * size, none)))
         .withColumn("balance", F.col("cash") + F.col("position") * F.col("close")))
    last = F.when(now == F.col("entry_time"), flat).otherwise(invested + size * F.col("_last_close"))
    change = F.when(running | (now == F.col("exit_time")), F.col("balance") - last).otherwise(none)
    return b.select(*keys, "bar_start", "position", "cash", "balance", change.alias("change"), "initial")


def with_peak(bal: DataFrame, keys: Sequence[str] = ("symbol",),
              chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Balances with ``peak`` = the larger of the initial balance and the
    highest balance so far."""
    keys = list(keys)
    run = series.running(bal, keys, ["bar_start"], {"_hi": ("max", F.col("balance"))},
                         chunk_seconds)
    return run.withColumn("peak", F.greatest(F.col("initial"), F.col("_hi"))).drop("_hi")


def max_drawdown(bal: DataFrame, keys: Sequence[str] = ("symbol",),
                 chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Largest fall below the running peak, as amount and as fraction of the
    peak, maximised separately per key."""
    keys = list(keys)
    p = with_peak(bal, keys, chunk_seconds)
    dd = F.col("peak") - F.col("balance")
    return p.groupBy(*keys).agg(F.max(dd).alias("max_drawdown"),
                                F.max(dd / F.col("peak")).alias("max_drawdown_ratio"))


def final_balance(bal: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Last bar, ending balance and result (ending minus initial) per key."""
    keys = list(keys)
    balance, initial = (F.max_by(name, "bar_start") for name in ("balance", "initial"))
    return bal.groupBy(*keys).agg(F.max("bar_start").alias("last_bar"), balance.alias("ending_balance"),
                                  (balance - initial).alias("result"))


def ledger(trade_table: DataFrame, sig: DataFrame, keys: Sequence[str] = ("symbol",),
           size: Column | float = 10.0) -> DataFrame:
    """One line per round trip with profit and the number of bars held (entry
    bar to exit bar inclusive, or to the last bar while open)."""
    keys = list(keys)
    held = (sig.where(F.col("trade_id") > 0)
            .join(trade_table.select(*keys, "trade_id", "exit_time"), [*keys, "trade_id"])
            .where(F.col("exit_time").isNull() | (F.col("bar_start") <= F.col("exit_time")))
            .groupBy(*keys, "trade_id").agg(F.count(F.lit(1)).alias("bars_held")))
    pnl = (F.col("exit_price") - F.col("entry_price")) * _col(size)
    return (trade_table.join(held, [*keys, "trade_id"], "left")
            .select(*keys, "trade_id", "entry_time", "entry_price", "exit_time", "exit_price",
                    "exit_action", pnl.alias("pnl"),
                    F.coalesce("bars_held", F.lit(0)).cast("long").alias("bars_held")))


def trade_stats(led: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Win rate, profit factor and stop count per key."""
    keys = list(keys)
    pnl = F.col("pnl")
    closed = F.count(pnl)
    wins = F.count(F.when(pnl > 0, 1))
    gains = F.sum(F.when(pnl > 0, pnl))
    losses_sum = F.sum(F.when(pnl < 0, pnl))
    return (led.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("trades"), closed.alias("closed"), wins.alias("wins"),
                 F.count(F.when(pnl < 0, 1)).alias("losses"),
                 F.count(F.when(F.col("exit_action") == "STOP", 1)).alias("stops"),
                 F.coalesce(F.sum(pnl), F.lit(0.0)).alias("total_pnl"),
                 F.coalesce(gains, F.lit(0.0)).alias("_g"), losses_sum.alias("_l"))
            .select(*keys, "trades", "closed", "wins", "losses", "stops",
                    F.when(F.col("closed") > 0, F.col("wins") / F.col("closed")).alias("win_rate"),
                    "total_pnl",
                    F.when(F.col("_l") < 0, F.col("_g") / F.abs(F.col("_l")))
                    .alias("profit_factor")))


def drawdown_periods(bal: DataFrame, keys: Sequence[str] = ("symbol",),
                     chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Every run of bars below the running peak: start, trough and recovery.

    A run starts on a bar below its peak whose previous bar was not; the
    previous bar's state comes from the running peak up to the previous bar
    and the previous balance, in the same chunked pass as the peak itself.
    """
    keys = list(keys)
    p = with_peak(bal, keys, chunk_seconds)
    prev = series.previous(p, keys, ["bar_start"], {"_pu": F.col("balance") < F.col("peak")},
                           chunk_seconds)
    under = F.col("balance") < F.col("peak")
    starts = prev.withColumn("_under", under).withColumn(
        "_start", (under & ~F.coalesce(F.col("_pu"), F.lit(False))).cast("long"))
    numbered = series.running(starts, keys, ["bar_start"], {"_ep": ("sum", F.col("_start"))},
                              chunk_seconds)
    under = F.col("_under")
    return (numbered.where(F.col("_ep") > 0)
            .groupBy(*keys, "_ep")
            .agg(F.min(F.when(under, F.col("bar_start"))).alias("start_time"),
                 F.min(F.when(under, F.struct("balance", "bar_start", "peak"))).alias("_t"),
                 F.min(F.when(~under, F.col("bar_start"))).alias("recovered_at"))
            .select(*keys, "start_time", F.col("_t.bar_start").alias("trough_time"),
                    F.col("_t.balance").alias("trough_balance"),
                    (F.col("_t.peak") - F.col("_t.balance")).alias("depth"), "recovered_at"))


def equity_daily(bal: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """End-of-day balance and position per key and UTC date, with bar count."""
    keys = list(keys)
    return (bal.groupBy(*keys, F.to_date("bar_start").alias("day"))
            .agg(F.max(F.struct("bar_start", "balance", "position")).alias("_l"),
                 F.count(F.lit(1)).alias("bars"))
            .select(*keys, "day", F.col("_l.balance").alias("balance"),
                    F.col("_l.position").alias("position"), "bars"))


def sharpe_ratio(daily: DataFrame, initial: float = 10_000_000.0, periods: int = 365,
                 keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Annualised Sharpe ratio of daily balance returns (risk-free rate 0)."""
    keys = list(keys)
    d = daily.withColumn("_t", F.col("day").cast("timestamp"))
    prev = series.previous(d, keys, ["_t"], {"_pb": F.col("balance")}, 366 * series.DAY)
    ret = F.col("balance") / F.coalesce(F.col("_pb"), F.lit(initial)) - 1
    stats = (prev.withColumn("_r", ret).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("days"), F.avg("_r").alias("mean_return"),
                  F.stddev_samp("_r").alias("_sd")))
    sd = F.when(F.col("days") >= 2, F.col("_sd"))
    return stats.select(*keys, "days", "mean_return", sd.alias("sd_return"),
                        F.when((F.col("days") >= 2) & (F.col("_sd") != 0),
                               F.col("mean_return") / F.col("_sd") * (periods ** 0.5))
                        .alias("sharpe"))


def portfolio_balance(bal: DataFrame, initial: float = 10_000_000.0,
                      chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Total balance of all accounts at every bar time, each account carrying
    its latest balance forward (``initial`` before its first bar).

    The total at ``t`` is ``accounts * initial`` plus every account's changes
    up to ``t``, so it is a running sum over the distinct bar times of the
    per-time sum of changes; no account is ever joined to every time.
    """
    firsts = (bal.groupBy("symbol").agg(F.min("bar_start").alias("bar_start"))
              .withColumn("_first", F.lit(1)))
    per_time = (bal.join(firsts, ["symbol", "bar_start"], "left")
                .groupBy("bar_start")
                .agg(F.sum("change").alias("_chg"), F.count("_first").alias("_new"))
                .withColumn("_all", F.lit(0)))
    accounts = bal.agg(F.count_distinct("symbol").alias("_accounts")).withColumn("_all", F.lit(0))
    run = series.running(per_time, ["_all"], ["bar_start"],
                         {"_cum": ("sum", F.col("_chg")),
                          "accounts_started": ("sum", F.col("_new"))},
                         chunk_seconds)
    return (run.join(accounts, "_all")
            .select("bar_start",
                    (F.col("_accounts") * initial + F.col("_cum")).alias("total_balance"),
                    F.col("accounts_started").cast("long").alias("accounts_started")))


def buy_and_hold(bars: DataFrame, size: float = 10.0, initial: float = 10_000_000.0
                 ) -> DataFrame:
    """Buy ``size`` at the first bar's open and hold to the last close."""
    agg = bars.groupBy("symbol").agg(
        F.min(F.struct("bar_start", "open"))["open"].alias("first_open"),
        F.max(F.struct("bar_start", "close"))["close"].alias("last_close"))
    ending = F.lit(initial) + size * (F.col("last_close") - F.col("first_open"))
    return agg.select("symbol", "first_open", "last_close", ending.alias("ending_balance"),
                      (ending - initial).alias("result"))
