"""Whether the best of many strategy settings was chosen by skill or by luck.

The history is cut into blocks of days.  For every way to take half of the blocks, the
setting that earned most on them is picked and judged on the other half.  If picks are
mostly no better there than the median setting, the choice says little.

The balances are read once, into one row of block sums per setting and symbol.  All that
follows works on these rows, whose number doesn't depend on the length of the history.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Profits that differ by no more than this count as equal.
SAME_PROFIT = 1e-6


def block_profits(balances: DataFrame, days: DataFrame, blocks: int) -> DataFrame:
    """``(strategy_id, symbol, profits)``: the sum of ``profit`` over the bars that start in
    each block.  ``days`` has one row with the ``first`` and ``last`` day of the history,
    which the blocks share as evenly as whole days allow."""
    block = F.floor(F.date_diff(F.to_date("bar_start"), "first") * blocks / (F.date_diff("last", "first") + 1))
    sums = [F.coalesce(F.sum(F.when(F.col("_block") == b, F.col("profit"))), F.lit(0.0)) for b in range(blocks)]
    return (balances.join(F.broadcast(days)).withColumn("_block", block).groupBy("strategy_id", "symbol")
            .agg(F.array(*sums).alias("profits")))


def selection_luck(profits: DataFrame, blocks: int = 8) -> DataFrame:
    """How the best setting of each half of the blocks did on the other half.

    Per symbol with at least two settings: their number, how many picks earned less than
    the median setting on the other blocks (``fails``), and the mean profit of all picks on
    the blocks that chose them and on the others.  Of equally good settings the one with
    the smallest id is picked.
    """
    halves = F.array(*[F.array(*map(F.lit, half)) for half in combinations(range(blocks), blocks // 2)])

    def total(places: str) -> Column:
        return F.expr(f"aggregate({places}, 0D, (sum, place) -> sum + profits[place])")

    rest = F.array_except(F.sequence(F.lit(0), F.lit(blocks - 1)), "half")
    tried = profits.select("*", F.posexplode(halves).alias("choice", "half")).withColumn("rest", rest).select(
        "symbol", "strategy_id", "choice", total("half").alias("chosen"), total("rest").alias("other"))
    best = F.max("chosen").over(Window.partitionBy("symbol", "choice"))
    picks = tried.withColumn("best", best).groupBy("symbol", "choice").agg(
        F.count("*").alias("settings"), F.median("other").alias("usual"),
        F.min(F.when(F.col("chosen") >= F.col("best") - SAME_PROFIT, F.struct("strategy_id", "chosen", "other"))).alias("pick"))
    return picks.where("settings > 1").groupBy("symbol").agg(
        F.max("settings").alias("settings"), F.count_if(F.col("pick.other") < F.col("usual") - SAME_PROFIT).alias("fails"),
        F.avg("pick.chosen").alias("chosen_profit"), F.avg("pick.other").alias("other_profit"))
