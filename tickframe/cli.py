"""Command-line entry point, for ``spark-submit --py-files tickframe.zip
tickframe/__main__.py`` or ``python -m tickframe``.

Examples of arguments::

    enrich --input /data/exports --output /out/enrich
    backtest --store /data/store --output /out/backtest
    query instrument_sma --store /data/store --output /out/sma
    stream-bars --source /feeds/bars --table /tables/bars \\
        --checkpoint /chk/bars --continuous
"""

from __future__ import annotations

import argparse
import inspect

from tickframe import streaming
from tickframe.plans import bar_store, bars, jobs, prints, strategy, ticks
from tickframe.session import build_session

QUERY_MODULES = (ticks, bars, prints, strategy)


def _queries() -> dict:
    """Query functions of the plan modules taking ``(spark, root)``."""
    out = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and inspect.signature(fn).return_annotation == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickframe")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("enrich", help="tick export files to window text lines")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("ingest-ticks", help="tick lines table to tick table and quarantine")
    p.add_argument("--store", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("ingest-bars", help="merge the vendor bar feed into the bar table")
    p.add_argument("--store", required=True)
    p.add_argument("--table", required=True)
    p = sub.add_parser("backtest", help="the hourly close-above-SMA strategy job")
    p.add_argument("--store", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("query", help="run one query and write it as Parquet")
    p.add_argument("name", choices=sorted(_queries()))
    p.add_argument("--store", required=True)
    p.add_argument("--output", required=True)
    for name, help_text in (("stream-enrich", "window lines from arriving tick files"),
                            ("stream-bars", "keep the bar feed as a keyed table"),
                            ("stream-print-bars", "minute bars from arriving prints")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--source", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--continuous", action="store_true",
                       help="keep running with a one-minute trigger")
    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "enrich":
        jobs.enrich_job(spark, args.input, args.output)
    elif args.command == "ingest-ticks":
        jobs.tick_ingest_job(spark, args.store, args.output)
    elif args.command == "ingest-bars":
        bar_store.bars_ingest_job(spark, args.store, args.table)
    elif args.command == "backtest":
        strategy.backtest_job(spark, args.store, args.output)
    elif args.command == "query":
        _queries()[args.name](spark, args.store).write.mode("errorifexists").parquet(args.output)
    else:
        once = not args.continuous
        run = {"stream-enrich": lambda: streaming.run_enrich_stream(
                   spark, args.source, args.table, args.checkpoint, available_now=once),
               "stream-bars": lambda: streaming.run_bar_upsert(
                   spark, args.source, args.table, args.checkpoint, available_now=once),
               "stream-print-bars": lambda: streaming.run_print_bars(
                   spark, args.source, args.table, args.checkpoint, available_now=once)}
        run[args.command]()
        if not once:
            spark.streams.awaitAnyTermination()
