"""One account that the trades of many instruments share.

Every entry invests a share of the cash at hand, so its size depends on how all
earlier trades of the account ended.  That is a recurrence over the account's orders,
one after another.  A pass over them carries the cash and the open trades; it sees
one short row for each order and holds no more than the trades open at a time.
Everything per bar, which is most of the rows, is worked out from its result with
running sums over time chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import series


def size_orders(orders: DataFrame, account: str, share: float = 0.1, initial: float = 100_000.0) -> DataFrame:
    """``orders`` with the ``units`` that each buys or sells, the ``cash`` after it
    and its number ``seq`` in its account.

    At each time, sales come first, then entries, then stops, each by symbol.  An
    entry spends ``share`` of the cash; an exit sells all units of its trade.
    """
    turn = F.when(F.col("action") == "SELL", 0).when(F.col("action") == "BUY", 1).otherwise(2)

    def trade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        owner, cash, seq, held = None, initial, 0, {}
        for batch in batches:
            rows = []
            for own, symbol, number, action, price in zip(
                    batch[account], batch["symbol"], batch["trade_id"], batch["action"], batch["price"], strict=True):
                if own != owner:
                    owner, cash, seq, held = own, initial, 0, {}
                if action == "BUY":
                    units = held[symbol, number] = cash * share / price
                    cash -= cash * share
                else:
                    units = held.pop((symbol, number))
                    cash += units * price
                seq += 1
                rows.append((units, cash, seq))
            yield batch.assign(**dict(zip(("units", "cash", "seq"), zip(*rows, strict=True) if rows else ((), (), ()), strict=True)))

    named = orders.where(F.col(account).isNotNull()).drop("size", "stop_price").withColumn("_turn", turn)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema) + ", units double, cash double, seq long"
    return (named.repartition(account).sortWithinPartitions(account, "bar_start", "_turn", "symbol", "trade_id")
            .mapInPandas(trade, schema).drop("_turn"))


def account_balances(bars: DataFrame, sized: DataFrame, account: str, initial: float = 100_000.0,
                     chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Per account and bar time: ``cash``, ``open_trades``, ``balance`` and ``peak``,
    the highest balance so far and at least ``initial``.

    ``bars`` are signal rows with their ``account``; an open trade is valued at its
    symbol's latest close.  What each symbol's bars add to the open trades' value is
    summed per time and then over time, so no account is joined to every time.
    """
    entry, exit_ = (F.max(F.when(kind, F.struct("bar_start", "units"))) for kind in (F.col("action") == "BUY", F.col("action") != "BUY"))
    trades = sized.groupBy("symbol", "trade_id").agg(entry.alias("_in"), exit_.alias("_out"))
    held = F.col("_in").isNotNull() & (F.col("_out").isNull() | (F.col("bar_start") < F.col("_out.bar_start")))
    valued = (bars.where(F.col(account).isNotNull()).join(trades, ["symbol", "trade_id"], "left")
              .select(account, "symbol", "bar_start", held.cast("long").alias("_open"),
                      F.when(held, F.col("_in.units") * F.col("close")).otherwise(0.0).alias("_value")))
    before = series.previous(valued, ["symbol"], ["bar_start"], {"_was_open": F.col("_open"), "_was": F.col("_value")}, chunk_seconds)
    changes = before.groupBy(account, "bar_start").agg(
        F.sum(F.col("_value") - F.coalesce("_was", F.lit(0.0))).alias("_value"),
        F.sum(F.col("_open") - F.coalesce("_was_open", F.lit(0))).alias("_open"))
    cash = sized.groupBy(account, "bar_start").agg(F.max(F.struct("seq", "cash"))["cash"].alias("_cash"))
    run = series.running(changes.join(cash, [account, "bar_start"], "left"), [account], ["bar_start"], {
        "value": ("sum", F.col("_value")), "open_trades": ("sum", F.col("_open")), "cash": ("last", F.col("_cash"))}, chunk_seconds)
    known = F.coalesce("cash", F.lit(initial))
    value = F.when(F.col("open_trades") > 0, F.col("value")).otherwise(0.0)
    bal = run.select(account, "bar_start", known.alias("cash"), "open_trades", (known + value).alias("balance"))
    top = series.running(bal, [account], ["bar_start"], {"_top": ("max", F.col("balance"))}, chunk_seconds)
    return top.withColumn("peak", F.greatest(F.lit(initial), "_top")).drop("_top")
