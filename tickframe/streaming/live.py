"""Trading signals decided live, as vendor bars arrive.

A backtest knows every correction; a live strategy decides on what it has been told so
far.  Here each symbol's newest bar brings one decision, made once and never changed, from
the bars known at that moment.  Bars that come late and corrections bring none, but
count from then on.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.operators import bars as B
from tickframe.streaming import BAR_SCHEMA, _parquet_stream, _run, _trigger, keep_state_on_disk

DECISIONS = "symbol string, bar_start long, decided_at long, close double, sma double, signal boolean"
DAY = 86_400_000_000
#: Differences below this share of the price are rounding.
ROUNDING = 1e-12


class KnownBars:
    """A symbol's bars while new ones are worked on: the newest version of each, day by
    day as the state holds them.  Only the days that are needed are read, each once."""

    def __init__(self, stored) -> None:
        self.stored = stored
        self.days: dict[int, dict[int, tuple]] = {}
        self.starts: dict[int, list[int]] = {}
        self.numbers: list[int] | None = None
        self.changed: set[int] = set()

    def day(self, number: int) -> dict[int, tuple]:
        """A day's bars: revision, arrival and close, which is None for an invalid bar."""
        if number not in self.days:
            stored = self.stored.getValue((number,)) if self.stored.exists() and self.stored.containsKey((number,)) else ((),) * 4
            self.days[number] = {s: tuple(v) for s, *v in zip(*stored, strict=True)}
            self.starts[number] = sorted(self.days[number])
            if self.numbers is not None and number not in self.numbers:
                insort(self.numbers, number)
        return self.days[number]

    def learn(self, start: int, revision: int, received: int, close: float | None) -> None:
        """Keep this version of a bar unless a newer one is known."""
        number = start // DAY
        day = self.day(number)
        if start not in day:
            insort(self.starts[number], start)
        elif day[start][:2] > (revision, received):
            return
        day[start] = revision, received, close
        self.changed.add(number)

    def last_closes(self, start: int, rows: int) -> list[float]:
        """The latest valid closes, going back from the newest bar as many days as it takes."""
        closes: list[float] = []
        number = start // DAY
        while True:
            day = self.day(number)
            for known in reversed(self.starts[number]):
                if day[known][2] is not None:
                    closes.append(day[known][2])
                    if len(closes) == rows:
                        return closes
            if self.numbers is None:
                self.numbers = sorted(({key[0] for key in self.stored.keys()} if self.stored.exists() else set()) | self.days.keys())
            older = bisect_left(self.numbers, number)
            if not older:
                return closes
            number = self.numbers[older - 1]

    def save(self) -> None:
        for number in self.changed:
            starts, day = self.starts[number], self.days[number]
            self.stored.updateValue((number,), (starts, *([day[s][i] for s in starts] for i in range(3))))


class LiveSignals(StatefulProcessor):
    """Decides for one symbol.  Its state is the latest bar's start and, day by day,
    the newest version of every known bar."""

    def __init__(self, sma_rows: int = 6) -> None:
        self.sma_rows = sma_rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "start long")
        self.stored = handle.getMapState("days", "day long", "start array<long>, revision array<long>, received array<long>, close array<double>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        feed = pd.concat(rows).dropna(subset=["received"]).sort_values(["received", "start"])
        latest = before = self.latest.get()[0] if self.latest.exists() else None
        known, decisions = KnownBars(self.stored), []
        columns = (feed[name].tolist() for name in ("received", "start", "revision", "close", "valid"))
        for received, together in groupby(zip(*columns, strict=True), itemgetter(0)):
            for _, start, revision, close, valid in together:
                known.learn(int(start), int(revision), int(received), close if valid else None)
            newest = int(start)
            if latest is None or newest > latest:
                latest = newest
                close = known.day(newest // DAY)[newest][2]
                if close is not None:
                    closes = known.last_closes(newest, self.sma_rows)
                    sma = math.fsum(closes) / self.sma_rows if len(closes) == self.sma_rows else None
                    decisions.append((key[0], newest, int(received), close, sma, sma is not None and close - sma > ROUNDING * abs(close)))
        known.save()
        if latest != before:
            self.latest.update((latest,))
        yield pd.DataFrame(decisions, columns=["symbol", "bar_start", "decided_at", "close", "sma", "signal"]).astype({"sma": float})

    def close(self) -> None:
        pass


def live_signals(bars: DataFrame, sma_rows: int = 6) -> DataFrame:
    """Decisions of the close-above-average rule on a stream of vendor bars."""
    known = bars.select("symbol", F.unix_micros("bar_start").alias("start"), F.unix_micros("received_at").alias("received"),
                        F.col("revision").cast("long").alias("revision"), "close", B.invalid_reason(bars).isNull().alias("valid"))
    made = known.groupBy("symbol").transformWithStateInPandas(LiveSignals(sma_rows), DECISIONS, "Append", "None")
    return made.select("symbol", F.timestamp_micros("bar_start").alias("bar_start"), F.timestamp_micros("decided_at").alias("decided_at"),
                       "close", F.when(~F.isnan("sma"), F.col("sma")).alias("sma"), "signal")


def run_live_signals(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int = 1,
                     available_now: bool = True, interval: str = "1 minute") -> None:
    """Append the decisions on bars arriving under ``source`` to a Parquet table.

    Bars must arrive in the order of ``received_at``, those with the same one together;
    how they fall into batches doesn't matter.  State and progress are in the
    checkpoint, and the file sink takes each batch once, so a restart loses and
    doubles nothing.
    """
    keep_state_on_disk(spark)
    out = live_signals(_parquet_stream(spark, source, BAR_SCHEMA, files_per_trigger))
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    _run(_trigger(writer, available_now, interval), available_now)
