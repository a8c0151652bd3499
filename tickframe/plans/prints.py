"""Queries over the trade print feed (table ``trade_prints``).

"Clean prints" keep each print's earliest delivery and drop prints without a
positive price or quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import joins as J
from tickframe.operators import market as M
from tickframe.operators import prints as P
from tickframe.plans import bars as bar_plans
from tickframe.sources.tables import read_table


def raw_prints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_prints")


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def print_clean(spark: SparkSession, root: str,
                columns: list[str] | None = None) -> DataFrame:
    """One usable row per trade; ``columns`` narrows it to what a consumer reads."""
    return P.clean_prints(raw_prints(spark, root), columns)


BAR_INPUT = ["symbol", "ts"]


def print_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Prints delivered more than once."""
    return P.duplicate_prints(raw_prints(spark, root)).select(
        "print_id", "symbol", "deliveries", "arrivals", "first_received", "last_received",
        "resend_delay_seconds")


def late_prints(spark: SparkSession, root: str) -> DataFrame:
    """Trades first delivered over a minute after they happened."""
    return P.late_prints(raw_prints(spark, root))


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Traded symbols missing from the instrument list."""
    return P.unknown_symbols(raw_prints(spark, root), instruments(spark, root)).select(
        "symbol", "prints", "first_ts", "last_ts")


def ohlc_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars from clean prints."""
    return P.minute_bars(print_clean(spark, root, BAR_INPUT))


def ohlc_bars_hourly(spark: SparkSession, root: str, clean: DataFrame | None = None) -> DataFrame:
    """Hourly OHLCV bars from clean prints; ``clean`` are those of the store, where a job
    already has them."""
    return P.hourly_bars(print_clean(spark, root, BAR_INPUT) if clean is None else clean)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLCV bars with VWAP and venue count."""
    return P.daily_bars(print_clean(spark, root, BAR_INPUT + ["venue"]))


def print_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Prints over 1.5 times away from their minute's median price."""
    return P.price_outliers(print_clean(spark, root, ["symbol", "ts"]))


def print_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions split by pauses of over five minutes."""
    return P.sessions(print_clean(spark, root, ["symbol", "ts"])).select(
        "symbol", "session_start", "last_print", "prints", "volume")


def volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume by 100-tick price level per symbol and day."""
    return M.volume_profile(print_clean(spark, root, ["symbol", "ts"]),
                            instruments(spark, root))


def venue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's share of a symbol's daily quantity."""
    clean = print_clean(spark, root, ["symbol", "ts", "venue"])
    return M.venue_share(clean).select("symbol", "day", "venue", "volume", "share")


def price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Cross-venue price spread per symbol and minute."""
    return M.price_dispersion(print_clean(spark, root, ["symbol", "ts", "venue"]))


def buy_sell_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly buyer- versus seller-initiated quantity."""
    return M.buy_sell_imbalance(print_clean(spark, root, ["symbol", "ts", "side"]))


def rollup_volume(spark: SparkSession, root: str) -> DataFrame:
    """Notional by asset class, symbol and day with subtotals and total."""
    return M.rollup_notional(print_clean(spark, root, ["symbol", "ts"]),
                             instruments(spark, root))


def intraday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average quantity by minute of the UTC day per symbol."""
    return M.intraday_profile(ohlc_bars(spark, root))


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile trade size per symbol."""
    return M.size_quantiles(print_clean(spark, root, ["symbol"]))


def approx_distinct_prices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct price levels per symbol and day."""
    return M.distinct_price_levels(print_clean(spark, root, ["symbol", "ts"]))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """The five largest absolute daily moves per day."""
    return M.top_movers(daily_bars(spark, root))


def instrument_activity(spark: SparkSession, root: str) -> DataFrame:
    """Prints, notional and bar coverage per listed instrument."""
    return M.instrument_activity(instruments(spark, root),
                                 print_clean(spark, root, ["symbol", "ts"]),
                                 bar_plans.clean(spark, root))


def asof_bar_close(spark: SparkSession, root: str) -> DataFrame:
    """Each clean print with the close of the last completed clean bar before it."""
    return J.asof_bar_close(print_clean(spark, root, ["symbol", "ts"]),
                            bar_plans.clean(spark, root))


def bar_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Vendor minute bars against print-built minute bars."""
    return J.reconcile(bar_plans.clean(spark, root), ohlc_bars(spark, root))


# Reference SQL (DuckDB dialect, tables registered as views under their
# names): the same results stated directly, used by the tests.

CLEAN_PRINTS_SQL = """
SELECT print_id, symbol, venue, ts, received_at, price, qty, side, conditions
FROM (SELECT *, row_number() OVER (PARTITION BY print_id ORDER BY received_at) AS rn
      FROM trade_prints)
WHERE rn = 1 AND price > 0 AND qty IS NOT NULL AND qty > 0
"""

REPEATED_PRINTS_SQL = """
SELECT print_id, min(symbol) AS symbol, count(*) AS deliveries,
       count(DISTINCT received_at) AS arrivals, min(received_at) AS first_received,
       max(received_at) AS last_received,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS resend_delay_seconds
FROM trade_prints GROUP BY print_id HAVING count(*) > 1
"""

LATE_PRINTS_SQL = """
SELECT print_id, symbol, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_seconds,
       coalesce(list_contains(conditions, 'late_report'), false) AS flagged
FROM (SELECT *, row_number() OVER (PARTITION BY print_id ORDER BY received_at) AS rn
      FROM trade_prints)
WHERE rn = 1 AND received_at > ts + INTERVAL 60 SECONDS
"""

UNLISTED_SYMBOLS_SQL = """
SELECT symbol, count(DISTINCT print_id) AS prints, min(ts) AS first_ts, max(ts) AS last_ts
FROM trade_prints
WHERE symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def _bars_sql(bucket: str) -> str:
    return f"""
SELECT symbol, {bucket} AS bar_start,
       first(price ORDER BY ts, print_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, print_id DESC) AS close, sum(qty) AS volume,
       sum(price * qty) AS notional, count(*) AS trades
FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2
"""


MINUTE_BARS_SQL = _bars_sql("date_trunc('minute', ts)")
HOURLY_BARS_SQL = _bars_sql("date_trunc('hour', ts)")

DAILY_BARS_SQL = f"""
SELECT symbol, CAST(ts AS DATE) AS day,
       first(price ORDER BY ts, print_id) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts DESC, print_id DESC) AS close, sum(qty) AS volume,
       sum(price * qty) AS notional, sum(price * qty) / sum(qty) AS vwap, count(*) AS trades,
       count(DISTINCT venue) AS venues
FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2
"""

MINUTE_MEDIAN_OUTLIERS_SQL = f"""
WITH p AS (SELECT *, date_trunc('minute', ts) AS m FROM ({CLEAN_PRINTS_SQL})),
med AS (SELECT symbol, m, median(price) AS median FROM p GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT print_id, p.symbol, ts, price, median, price / median AS ratio
FROM p JOIN med ON p.symbol = med.symbol AND p.m = med.m
WHERE price > 1.5 * median OR price < median / 1.5
"""

ACTIVITY_SESSIONS_SQL = f"""
SELECT symbol, min(ts) AS session_start, max(ts) AS last_print, count(*) AS prints,
       sum(qty) AS volume
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 300 SECONDS THEN 1 ELSE 0 END)
                  OVER (PARTITION BY symbol ORDER BY ts, print_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
      FROM (SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, print_id) AS prev
            FROM ({CLEAN_PRINTS_SQL})))
GROUP BY symbol, sess
"""

PRICE_LEVEL_VOLUME_SQL = f"""
SELECT p.symbol, CAST(ts AS DATE) AS day,
       CAST(floor(round(price / tick_size) / 100) AS BIGINT) AS level,
       CAST(floor(round(price / tick_size) / 100) AS BIGINT) * 100 * any_value(tick_size)
         AS level_low,
       sum(qty) AS volume, count(*) AS prints
FROM ({CLEAN_PRINTS_SQL}) p JOIN instruments i ON p.symbol = i.symbol
GROUP BY 1, 2, 3
"""

VENUE_DAILY_SHARE_SQL = f"""
SELECT symbol, day, venue, volume, volume / sum(volume) OVER (PARTITION BY symbol, day) AS share
FROM (SELECT symbol, CAST(ts AS DATE) AS day, venue, sum(qty) AS volume
      FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2, 3)
"""

CROSS_VENUE_SPREAD_SQL = f"""
SELECT symbol, date_trunc('minute', ts) AS bar_start, count(DISTINCT venue) AS venues,
       count(*) AS prints, min(price) AS min_price, max(price) AS max_price,
       (max(price) - min(price)) / min(price) AS rel_spread
FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT venue) >= 2
"""

HOURLY_SIDE_IMBALANCE_SQL = f"""
SELECT symbol, bar_start, buy_qty, sell_qty, unknown_qty,
       CASE WHEN buy_qty + sell_qty <> 0 THEN (buy_qty - sell_qty) / (buy_qty + sell_qty)
       END AS imbalance
FROM (SELECT symbol, date_trunc('hour', ts) AS bar_start,
             coalesce(sum(qty) FILTER (WHERE side = 'B'), 0) AS buy_qty,
             coalesce(sum(qty) FILTER (WHERE side = 'S'), 0) AS sell_qty,
             coalesce(sum(qty) FILTER (WHERE side IS NULL OR side NOT IN ('B', 'S')), 0)
               AS unknown_qty
      FROM ({CLEAN_PRINTS_SQL}) GROUP BY 1, 2)
"""

NOTIONAL_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(asset_class, p.symbol, CAST(ts AS DATE))
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       asset_class, p.symbol AS symbol, CAST(ts AS DATE) AS day,
       sum(price * qty) AS notional, count(*) AS prints
FROM ({CLEAN_PRINTS_SQL}) p JOIN instruments i ON p.symbol = i.symbol
GROUP BY ROLLUP (asset_class, p.symbol, CAST(ts AS DATE))
"""

MINUTE_OF_DAY_PROFILE_SQL = f"""
WITH b AS ({MINUTE_BARS_SQL}),
s AS (SELECT symbol, count(DISTINCT CAST(bar_start AS DATE)) AS d, sum(volume) AS total
      FROM b GROUP BY symbol)
SELECT b.symbol, CAST(hour(bar_start) * 60 + minute(bar_start) AS INTEGER) AS minute_of_day,
       count(*) AS bars, sum(volume) / any_value(d) AS avg_volume,
       sum(volume) / any_value(total) AS share
FROM b JOIN s ON b.symbol = s.symbol GROUP BY 1, 2
"""

DAILY_TOP_MOVERS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, ret
FROM (SELECT day, symbol, close / open - 1 AS ret,
             row_number() OVER (PARTITION BY day ORDER BY abs(close / open - 1) DESC, symbol)
               AS rank
      FROM ({DAILY_BARS_SQL}))
WHERE rank <= 5
"""

INSTRUMENT_COVERAGE_SQL = """
SELECT i.instrument_id, i.symbol, i.asset_class, coalesce(p.prints, 0) AS prints,
       coalesce(p.notional, 0) AS notional, p.first_ts, p.last_ts,
       coalesce(b.bars, 0) AS bars, b.first_bar, b.last_bar
FROM instruments i
LEFT JOIN (SELECT symbol, count(*) AS prints, sum(price * qty) AS notional,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM ({clean_prints}) GROUP BY symbol) p ON i.symbol = p.symbol
LEFT JOIN (SELECT symbol, count(*) AS bars, min(bar_start) AS first_bar,
                  max(bar_start) AS last_bar
           FROM ({clean_bars}) GROUP BY symbol) b ON i.symbol = b.symbol
"""

ASOF_BAR_CLOSE_SQL = """
SELECT p.print_id, p.symbol, p.ts, p.price, b.bar_start, b.close AS bar_close,
       p.price / b.close - 1 AS deviation
FROM ({clean_prints}) p
ASOF LEFT JOIN (SELECT symbol, bar_start, close, bar_start + INTERVAL 60 SECONDS AS done
                FROM ({clean_bars})) b
  ON p.symbol = b.symbol AND p.ts >= b.done
"""

VENDOR_PRINT_RECONCILE_SQL = """
SELECT coalesce(v.symbol, p.symbol) AS symbol, coalesce(v.bar_start, p.bar_start) AS bar_start,
       v.symbol IS NOT NULL AS in_vendor, p.symbol IS NOT NULL AS in_prints,
       v.close AS vendor_close, p.close AS print_close, v.volume AS vendor_volume,
       p.volume AS print_volume, p.close / v.close - 1 AS close_diff
FROM ({clean_bars}) v FULL OUTER JOIN ({minute_bars}) p
  ON v.symbol = p.symbol AND v.bar_start = p.bar_start
"""


def _with_bars(sql: str) -> str:
    from tickframe.plans.bars import CLEAN_BARS_SQL

    return sql.format(clean_prints=CLEAN_PRINTS_SQL, clean_bars=CLEAN_BARS_SQL,
                      minute_bars=MINUTE_BARS_SQL)


INSTRUMENT_COVERAGE_SQL = _with_bars(INSTRUMENT_COVERAGE_SQL)
ASOF_BAR_CLOSE_SQL = _with_bars(ASOF_BAR_CLOSE_SQL)
VENDOR_PRINT_RECONCILE_SQL = _with_bars(VENDOR_PRINT_RECONCILE_SQL)
