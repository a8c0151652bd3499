"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir, duck_for
from tests.frames import assert_frames_match
from tickframe.plans import bar_store, jobs
from tickframe.plans import bars as B
from tickframe.plans import prints as P
from tickframe.plans import strategy as S
from tickframe.plans import ticks as T

CASES = [
    ("tick_parse", T.tick_parse, T.KEPT_TICKS_SQL),
    ("tick_rejects", T.tick_rejects, T.REJECTED_LINES_SQL),
    ("tick_volume", T.tick_volume, T.KEPT_TICKS_WITH_VOLUME_SQL),
    ("window_sma", T.window_sma, T.SLIDING_WINDOW_SMA_SQL),
    ("file_parse_summary", T.file_parse_summary, T.FILE_SUMMARY_SQL),
    ("enrich_by_file", jobs.enrich_by_file, T.SLIDING_WINDOW_SMA_BY_FILE_SQL),
    ("tick_ingest_job", jobs.tick_ingest_job, jobs.TICK_TABLE_SQL),
    ("bars_ingest_job", bar_store.bars_ingest_job, B.CLEAN_BARS_SQL),
    ("bar_latest", B.bar_latest, B.CURRENT_BARS_SQL),
    ("bar_duplicates", B.bar_duplicates, B.REPEATED_BARS_SQL),
    ("bar_quarantine", B.bar_quarantine, B.QUARANTINED_BARS_SQL),
    ("late_bars", B.late_bars, B.LATE_FIRST_VERSIONS_SQL),
    ("bars_resample", B.bars_resample, B.HOURLY_FROM_MINUTES_SQL),
    ("bar_gaps", B.bar_gaps, B.MISSING_MINUTES_SQL),
    ("bar_gap_fill", B.bar_gap_fill, B.FILLED_MINUTES_SQL),
    ("bar_session_coverage", B.bar_session_coverage, B.SESSION_COVERAGE_SQL),
    ("instrument_sma", B.instrument_sma, B.INSTRUMENT_WINDOW_SMA_SQL),
    ("named_indicators", B.named_indicators, B.INSTRUMENT_WINDOW_INDICATORS_SQL),
    ("trailing_indicators", B.trailing_indicators, B.TRAILING_BAR_INDICATORS_SQL),
    ("minute_returns", B.minute_returns, B.BAR_RETURNS_SQL),
    ("realized_volatility", B.realized_volatility, B.DAILY_REALIZED_VOLATILITY_SQL),
    ("rolling_volatility", B.rolling_volatility, B.TRAILING_RETURN_VOLATILITY_SQL),
    ("volume_spikes", B.volume_spikes, B.VOLUME_SPIKES_SQL),
    ("bollinger_bands", B.bollinger_bands, B.BOLLINGER_BANDS_SQL),
    ("ema", B.ema, B.EMA_20_SQL),
    ("rsi", B.rsi, B.RSI_14_SQL),
    ("atr", B.atr, B.ATR_14_SQL),
    ("macd", B.macd, B.MACD_SQL),
    ("return_correlation", B.return_correlation, B.PAIRWISE_RETURN_CORRELATION_SQL),
    ("print_clean", P.print_clean, P.CLEAN_PRINTS_SQL),
    ("print_duplicates", P.print_duplicates, P.REPEATED_PRINTS_SQL),
    ("late_prints", P.late_prints, P.LATE_PRINTS_SQL),
    ("unknown_symbols", P.unknown_symbols, P.UNLISTED_SYMBOLS_SQL),
    ("ohlc_bars", P.ohlc_bars, P.MINUTE_BARS_SQL),
    ("ohlc_bars_hourly", P.ohlc_bars_hourly, P.HOURLY_BARS_SQL),
    ("daily_bars", P.daily_bars, P.DAILY_BARS_SQL),
    ("print_outliers", P.print_outliers, P.MINUTE_MEDIAN_OUTLIERS_SQL),
    ("print_sessions", P.print_sessions, P.ACTIVITY_SESSIONS_SQL),
    ("volume_profile", P.volume_profile, P.PRICE_LEVEL_VOLUME_SQL),
    ("venue_share", P.venue_share, P.VENUE_DAILY_SHARE_SQL),
    ("price_dispersion", P.price_dispersion, P.CROSS_VENUE_SPREAD_SQL),
    ("buy_sell_imbalance", P.buy_sell_imbalance, P.HOURLY_SIDE_IMBALANCE_SQL),
    ("rollup_volume", P.rollup_volume, P.NOTIONAL_ROLLUP_SQL),
    ("intraday_profile", P.intraday_profile, P.MINUTE_OF_DAY_PROFILE_SQL),
    ("top_movers", P.top_movers, P.DAILY_TOP_MOVERS_SQL),
    ("instrument_activity", P.instrument_activity, P.INSTRUMENT_COVERAGE_SQL),
    ("asof_bar_close", P.asof_bar_close, P.ASOF_BAR_CLOSE_SQL),
    ("bar_reconcile", P.bar_reconcile, P.VENDOR_PRINT_RECONCILE_SQL),
    ("strategy_signals", S.strategy_signals, S.HOURLY_SMA_SIGNALS_SQL),
]

STORES = ["sf0.01", "odd"]


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, store, name, query, sql):
    root = os.path.join(data_dir(), store)
    table = query(spark, root).toArrow()
    actual, duck = table.to_pandas(), duck_for(root)
    expected = duck.execute(sql).fetchdf()
    assert list(actual.columns) == list(expected.columns)
    assert_frames_match(actual, expected)
    # pandas shows NULL and NaN alike, so NULLs are counted before the conversion
    missing = ", ".join(f'count(*) - count("{c}")' for c in table.column_names)
    assert tuple(c.null_count for c in table.columns) == duck.execute(f"SELECT {missing} FROM ({sql})").fetchone()
