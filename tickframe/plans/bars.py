"""Queries over the vendor minute-bar feed (table ``bars_1m``).

"Clean bars" are the current version of each bar (highest revision, then
latest arrival) that passes the price and volume checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import indicators as I
from tickframe.operators import windows as W
from tickframe.sources.tables import read_table


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars_1m")


def bar_latest(spark: SparkSession, root: str) -> DataFrame:
    """One current version per symbol and minute."""
    return B.latest_bars(raw_bars(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    """Current bars that pass every validity check."""
    return B.clean_bars(bar_latest(spark, root))


def bar_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered more than once, with copies, versions and arrival span."""
    return B.duplicate_bars(raw_bars(spark, root))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current bars failing a check, with the first failed check."""
    return B.quarantined_bars(bar_latest(spark, root))


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """First versions that arrived over a minute after their minute closed."""
    return B.late_first_versions(raw_bars(spark, root))


def bars_resample(spark: SparkSession, root: str) -> DataFrame:
    """Clean minute bars rolled up into hourly OHLCV bars."""
    return B.resample(clean(spark, root), "hour")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing minutes between consecutive current bars of each symbol."""
    return B.gaps(bar_latest(spark, root))


def bar_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """A bar for every minute of each symbol's range, carrying the last close."""
    return B.fill_gaps(clean(spark, root))


def bar_session_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each instrument's session minutes with a clean bar, per day."""
    return B.session_coverage(clean(spark, root), read_table(spark, root, "instruments"))


def _windowed(spark: SparkSession, root: str, indicators: dict) -> DataFrame:
    c = clean(spark, root).withColumn("_t", F.unix_seconds("bar_start"))
    out = W.window_indicators(c, indicators, time_col="_t", by=("symbol",), panes=False)
    return (out.withColumn("window_start", F.timestamp_seconds("window_start"))
            .withColumn("timestamp", F.timestamp_seconds("timestamp")))


def instrument_sma(spark: SparkSession, root: str) -> DataFrame:
    """6-minute sliding-window (1-minute slide) mean close per symbol."""
    return _windowed(spark, root, {"sma": W.sma()}).select(
        "symbol", "window_start", "timestamp", "period", "sma")


def named_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Mean close, highest high, lowest low and volume-weighted close per
    symbol and sliding window, in one pass."""
    out = _windowed(spark, root, {"sma": W.sma(), "highest_high": W.highest(),
                                  "lowest_low": W.lowest(),
                                  "vwap_close": W.weighted_mean("close", "volume")})
    return out.select("symbol", "window_start", "period", "sma", "highest_high", "lowest_low",
                      "vwap_close")


def trailing_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Per bar: 6-row SMA, high and low, and a 360-second time-range SMA."""
    return I.trailing_indicators(clean(spark, root))


def minute_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log returns between consecutive clean bars."""
    return I.minute_returns(clean(spark, root))


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized volatility per symbol from minute log returns."""
    return I.realized_volatility(minute_returns(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 60-return sample volatility per bar."""
    return I.rolling_volatility(minute_returns(spark, root))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes trading over 5 times the mean volume of the previous 60 bars."""
    return I.volume_spikes(clean(spark, root))


def ema(spark: SparkSession, root: str) -> DataFrame:
    """20-bar exponential moving average of close."""
    return I.ema(clean(spark, root).select("symbol", "bar_start", "close"))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-bar relative strength index with Wilder smoothing."""
    return I.rsi(clean(spark, root))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands (two population deviations)."""
    return I.bollinger_bands(clean(spark, root))


def atr(spark: SparkSession, root: str) -> DataFrame:
    """14-bar average true range with Wilder smoothing."""
    return I.atr(clean(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD (12, 26, 9) line, signal and histogram."""
    return I.macd(clean(spark, root))


def return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of minute log returns for every symbol pair."""
    symbols = raw_bars(spark, root).select("symbol").distinct().count()
    return I.return_correlation(minute_returns(spark, root), symbols)


# Reference SQL (DuckDB dialect, tables registered as views under their
# names): the same results stated directly, used by the tests.

CURRENT_BARS_SQL = """
SELECT symbol, bar_start, open, high, low, close, volume, trades, revision, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_start
                                   ORDER BY revision DESC, received_at DESC) AS rn
      FROM bars_1m)
WHERE rn = 1
"""

CLEAN_BARS_SQL = f"""
SELECT * FROM ({CURRENT_BARS_SQL})
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND low <= open AND low <= close AND high >= open AND high >= close
  AND (volume IS NULL OR volume >= 0)
"""

QUARANTINED_BARS_SQL = f"""
SELECT symbol, bar_start, revision,
  CASE WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
       THEN 'non_finite'
       WHEN high < low THEN 'high_below_low'
       WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
       WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM ({CURRENT_BARS_SQL})
WHERE NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND low <= open AND low <= close AND high >= open AND high >= close
  AND (volume IS NULL OR volume >= 0))
"""

REPEATED_BARS_SQL = """
SELECT symbol, bar_start, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS distinct_rows,
       max(revision) AS max_revision, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM (SELECT symbol, bar_start, open, high, low, close, volume, trades, revision, received_at,
             count(*) AS n FROM bars_1m GROUP BY ALL)
GROUP BY symbol, bar_start HAVING sum(n) > 1
"""

LATE_FIRST_VERSIONS_SQL = """
SELECT symbol, bar_start, min(received_at) AS received_at,
       (epoch_us(min(received_at)) - epoch_us(bar_start)) / 1e6 - 60 AS delay_seconds
FROM bars_1m WHERE revision = 1 GROUP BY symbol, bar_start
HAVING min(received_at) > bar_start + INTERVAL 120 SECONDS
"""

HOURLY_FROM_MINUTES_SQL = f"""
SELECT symbol, date_trunc('hour', bar_start) AS bar_start,
       arg_min(open, bar_start) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_start) AS close, sum(volume) AS volume,
       CAST(sum(trades) AS BIGINT) AS trades, count(*) AS minutes
FROM ({CLEAN_BARS_SQL}) GROUP BY 1, 2
"""

MISSING_MINUTES_SQL = f"""
SELECT symbol, prev + INTERVAL 60 SECONDS AS gap_start, bar_start AS gap_end,
       CAST((epoch(bar_start) - epoch(prev) - 60) / 60 AS BIGINT) AS missing_minutes
FROM (SELECT symbol, bar_start,
             lag(bar_start) OVER (PARTITION BY symbol ORDER BY bar_start) AS prev
      FROM ({CURRENT_BARS_SQL}))
WHERE prev IS NOT NULL AND bar_start > prev + INTERVAL 60 SECONDS
"""

FILLED_MINUTES_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL}),
m AS (SELECT symbol, unnest(generate_series(min(bar_start), max(bar_start),
                                            INTERVAL 1 MINUTE)) AS bar_start
      FROM c GROUP BY symbol),
j AS (SELECT m.symbol, m.bar_start, c.open, c.high, c.low, c.close, c.volume, c.trades,
             last_value(c.close IGNORE NULLS) OVER (PARTITION BY m.symbol ORDER BY m.bar_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
      FROM m LEFT JOIN c ON m.symbol = c.symbol AND m.bar_start = c.bar_start)
SELECT symbol, bar_start, coalesce(open, carried) AS open, coalesce(high, carried) AS high,
       coalesce(low, carried) AS low, coalesce(close, carried) AS close,
       CASE WHEN close IS NULL THEN 0e0 ELSE volume END AS volume,
       CAST(CASE WHEN close IS NULL THEN 0 ELSE trades END AS INTEGER) AS trades,
       close IS NULL AS filled
FROM j
"""

_WINDOWED = f"""
SELECT symbol, t - ((t % 60) + 60) % 60 - 60 * k AS ws, t, close, high, low, volume
FROM (SELECT symbol, CAST(epoch(bar_start) AS BIGINT) AS t, close, high, low, volume
      FROM ({CLEAN_BARS_SQL})), range(6) r(k)
"""

SESSION_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
days AS (SELECT unnest(generate_series(CAST(CAST(min(bar_start) AS DATE) AS TIMESTAMP),
                                       CAST(CAST(max(bar_start) AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS day FROM clean),
minutes AS (SELECT instrument_id, symbol, asset_class, day,
                   unnest(generate_series(day, day + INTERVAL 1439 MINUTES, INTERVAL 1 MINUTE)) AS minute
            FROM instruments, days)
SELECT m.instrument_id, m.symbol, CAST(m.day AS DATE) AS day, count(*) AS expected,
       count(c.symbol) AS covered, count(c.symbol) / count(*) AS coverage
FROM minutes m LEFT JOIN clean c ON m.symbol = c.symbol AND m.minute = CAST(c.bar_start AS TIMESTAMP)
WHERE m.asset_class = 'crypto' OR (isodow(m.day) <= 5 AND m.minute >= m.day + INTERVAL 870 MINUTES
                                   AND m.minute < m.day + INTERVAL 1260 MINUTES)
GROUP BY 1, 2, 3
"""

INSTRUMENT_WINDOW_SMA_SQL = f"""
SELECT symbol, to_timestamp(ws) AS window_start, to_timestamp(max(t)) AS "timestamp",
       CAST(count(*) AS INTEGER) AS period, avg(close) AS sma
FROM ({_WINDOWED}) GROUP BY symbol, ws
"""

INSTRUMENT_WINDOW_INDICATORS_SQL = f"""
SELECT symbol, to_timestamp(ws) AS window_start, CAST(count(*) AS INTEGER) AS period,
       avg(close) AS sma, max(high) AS highest_high, min(low) AS lowest_low,
       sum(close * volume) FILTER (WHERE volume IS NOT NULL)
         / nullif(sum(volume), 0) AS vwap_close
FROM ({_WINDOWED}) GROUP BY symbol, ws
"""

TRAILING_BAR_INDICATORS_SQL = f"""
SELECT symbol, bar_start, close,
  CASE WHEN rn >= 6 THEN avg(close) OVER w6 END AS sma_6,
  CASE WHEN rn >= 6 THEN max(high) OVER w6 END AS high_6,
  CASE WHEN rn >= 6 THEN min(low) OVER w6 END AS low_6,
  avg(close) OVER (PARTITION BY symbol ORDER BY bar_start
                   RANGE BETWEEN INTERVAL 359 SECONDS PRECEDING AND CURRENT ROW) AS sma_360s
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
      FROM ({CLEAN_BARS_SQL}))
WINDOW w6 AS (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

BAR_RETURNS_SQL = f"""
SELECT symbol, bar_start, prev_start,
       CASE WHEN close > 0 AND pc > 0 THEN close / pc - 1 END AS ret,
       CASE WHEN close > 0 AND pc > 0 THEN ln(close / pc) END AS log_ret
FROM (SELECT symbol, bar_start, close,
             lag(bar_start) OVER w AS prev_start, lag(close) OVER w AS pc
      FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_start))
WHERE prev_start IS NOT NULL
"""

DAILY_REALIZED_VOLATILITY_SQL = f"""
SELECT symbol, CAST(bar_start AS DATE) AS day, count(*) AS n_returns,
       sqrt(sum(log_ret * log_ret)) AS realized_vol, abs(sum(log_ret)) AS abs_move
FROM ({BAR_RETURNS_SQL}) WHERE log_ret IS NOT NULL GROUP BY 1, 2
"""

TRAILING_RETURN_VOLATILITY_SQL = f"""
SELECT symbol, bar_start,
  CASE WHEN row_number() OVER w >= 60 THEN stddev_samp(log_ret) OVER (PARTITION BY symbol
       ORDER BY bar_start ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS vol_60
FROM ({BAR_RETURNS_SQL}) WHERE log_ret IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY bar_start)
"""

VOLUME_SPIKES_SQL = f"""
SELECT symbol, bar_start, volume, trailing_mean, volume / trailing_mean AS ratio
FROM (SELECT symbol, bar_start, volume,
        CASE WHEN row_number() OVER w > 60 THEN avg(volume) OVER (PARTITION BY symbol
             ORDER BY bar_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) END AS trailing_mean
      FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_start))
WHERE volume IS NOT NULL AND trailing_mean > 0 AND volume > 5 * trailing_mean
"""

BOLLINGER_BANDS_SQL = f"""
SELECT symbol, bar_start, close, mid, sd, mid + 2 * sd AS upper, mid - 2 * sd AS lower,
       CASE WHEN sd <> 0 THEN (close - (mid - 2 * sd)) / ((mid + 2 * sd) - (mid - 2 * sd))
       END AS pct_b
FROM (SELECT symbol, bar_start, close,
        CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER w20 END AS mid,
        CASE WHEN row_number() OVER w >= 20 THEN stddev_pop(close) OVER w20 END AS sd
      FROM ({CLEAN_BARS_SQL})
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_start),
             w20 AS (PARTITION BY symbol ORDER BY bar_start
                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

EMA_20_SQL = f"""
WITH RECURSIVE c AS (
  SELECT symbol, bar_start, close,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
  FROM ({CLEAN_BARS_SQL})),
r AS (SELECT symbol, rn, bar_start, close, close AS ema_20 FROM c WHERE rn = 1
      UNION ALL
      SELECT c.symbol, c.rn, c.bar_start, c.close,
             (2e0 / 21) * c.close + (1 - 2e0 / 21) * r.ema_20
      FROM r JOIN c ON c.symbol = r.symbol AND c.rn = r.rn + 1)
SELECT symbol, bar_start, close, ema_20 FROM r
"""

RSI_14_SQL = f"""
WITH RECURSIVE c AS (
  SELECT symbol, bar_start, rn,
         coalesce(greatest(close - pc, 0), 0) AS g, coalesce(greatest(pc - close, 0), 0) AS l,
         sum(coalesce(greatest(close - pc, 0), 0)) OVER w AS cg,
         sum(coalesce(greatest(pc - close, 0), 0)) OVER w AS cl
  FROM (SELECT symbol, bar_start, close,
               lag(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS pc,
               row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
        FROM ({CLEAN_BARS_SQL}))
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (SELECT symbol, rn, bar_start, cg / 14 AS ag, cl / 14 AS al FROM c WHERE rn = 15
      UNION ALL
      SELECT c.symbol, c.rn, c.bar_start, (r.ag * 13 + c.g) / 14, (r.al * 13 + c.l) / 14
      FROM r JOIN c ON c.symbol = r.symbol AND c.rn = r.rn + 1)
SELECT c.symbol, c.bar_start,
       CASE WHEN r.al = 0 THEN (CASE WHEN r.ag > 0 THEN 1e2 ELSE 5e1 END)
            ELSE 100 - 100 / (1 + r.ag / r.al) END AS rsi_14
FROM c LEFT JOIN r ON c.symbol = r.symbol AND c.rn = r.rn
"""

ATR_14_SQL = f"""
WITH RECURSIVE c AS (
  SELECT symbol, bar_start, rn, tr,
         sum(tr) OVER (PARTITION BY symbol ORDER BY bar_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ct
  FROM (SELECT symbol, bar_start, row_number() OVER w AS rn,
               CASE WHEN lag(close) OVER w IS NULL THEN high - low
                    ELSE greatest(high - low, abs(high - lag(close) OVER w),
                                  abs(low - lag(close) OVER w)) END AS tr
        FROM ({CLEAN_BARS_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY bar_start))),
r AS (SELECT symbol, rn, ct / 14 AS atr FROM c WHERE rn = 14
      UNION ALL
      SELECT c.symbol, c.rn, (r.atr * 13 + c.tr) / 14
      FROM r JOIN c ON c.symbol = r.symbol AND c.rn = r.rn + 1)
SELECT c.symbol, c.bar_start, c.tr, r.atr AS atr_14
FROM c LEFT JOIN r ON c.symbol = r.symbol AND c.rn = r.rn
"""

MACD_SQL = f"""
WITH RECURSIVE c AS (
  SELECT symbol, bar_start, close,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
  FROM ({CLEAN_BARS_SQL})),
r AS (SELECT symbol, rn, bar_start, close AS e12, close AS e26, 0e0 AS sig FROM c WHERE rn = 1
      UNION ALL
      SELECT c.symbol, c.rn, c.bar_start,
             (2e0 / 13) * c.close + (1 - 2e0 / 13) * r.e12,
             (2e0 / 27) * c.close + (1 - 2e0 / 27) * r.e26,
             2e-1 * ((2e0 / 13) * c.close + (1 - 2e0 / 13) * r.e12
                    - ((2e0 / 27) * c.close + (1 - 2e0 / 27) * r.e26)) + 8e-1 * r.sig
      FROM r JOIN c ON c.symbol = r.symbol AND c.rn = r.rn + 1)
SELECT symbol, bar_start, e12 - e26 AS macd, sig AS signal, e12 - e26 - sig AS histogram FROM r
"""

PAIRWISE_RETURN_CORRELATION_SQL = f"""
WITH r AS (SELECT symbol, bar_start, log_ret FROM ({BAR_RETURNS_SQL}) WHERE log_ret IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN var_pop(a.log_ret) > 0 AND var_pop(b.log_ret) > 0
            THEN corr(a.log_ret, b.log_ret) END AS corr
FROM r a JOIN r b ON a.bar_start = b.bar_start AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING count(*) >= 30
"""
