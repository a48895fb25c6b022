"""Incremental ingest: land the source's new rows as files, above a persisted cursor.

The relational source is not a streaming source, so each poll is a small
batch read: rows with ``indice`` above the cursor (exclusive) that were
received before the poll's window ends, filtered to the plaza's completed
transits. The increment is written as Parquet files into its own folder of
the landing area, which a Structured Streaming query reads as a file stream.

Restart safety: an increment is written under a hidden name and moved to its
own in one step, so the landing area only ever shows whole increments. Its
name holds the largest ``indice`` in it. That is the persisted cursor:
landing the rows and committing the cursor are the same step, and a restart
reads it from the names alone. A poll with no new rows lands nothing and
leaves the cursor where it is.

Cost: a running ingest knows its cursor, so a poll neither lists nor reads
earlier increments. Those that the stream has taken in can be removed, all
but the newest, so the landing area doesn't grow with the age of the load.

Each row keeps every source column and gains ``poll_start``: the start of
the 60-second window, on a whole minute, in which it was received. A
catch-up run (one increment covering many windows) keeps each row's own
``poll_start``, so downstream per-poll semantics are unchanged.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viaflux.schemas import LANE_MESSAGES
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT, DEFAULT_STATION, transit_condition
from viaflux.workspace import make_folder, move_folder, names_in, remove_made_folder

POLL_SECONDS = 60
# The longest stretch of a backlog that one increment takes.
CATCH_UP = dt.timedelta(days=1)
LANDED_COLUMNS = [f.name for f in LANE_MESSAGES.fields] + ["poll_start"]


def landed_schema() -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANE_MESSAGES.fields)
    return f"{cols}, poll_start timestamp_ntz"


def with_poll_start(rows: DataFrame) -> DataFrame:
    """Add ``poll_start``: the whole minute in which the row was received."""
    return rows.withColumn("poll_start", F.date_trunc("minute", F.col("ts_received")).cast("timestamp_ntz"))


class Ingest:
    """Lands filtered source rows above a persisted cursor into ``landing``, a folder of its own."""

    def __init__(self, spark: SparkSession, landing: str, station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.station = station
        self.lane_limit = lane_limit
        self._cursor: int | None = None
        self._made: list[str] = []

    def cursor(self) -> int:
        """The largest indice landed so far, 0 before any; read from the landing area once."""
        if self._cursor is None:
            tops = [int(name.rsplit("-", 1)[1]) for name in names_in(self.spark, self.landing) if name.startswith("increment-")]
            self._cursor = max(tops, default=0)
        return self._cursor

    def pending(self, source: DataFrame, window_end: dt.datetime) -> DataFrame:
        """Rows the poll ending at ``window_end`` takes: above the cursor, received before the end."""
        rows = source.where(
            (F.col("indice") > F.lit(self.cursor()))
            & (F.col("ts_received") < F.lit(window_end).cast("timestamp_ntz"))
            & transit_condition(self.station, self.lane_limit)
        )
        return with_poll_start(rows).select(*LANDED_COLUMNS)

    def land(self, source: DataFrame, window_end: dt.datetime) -> int:
        """Land the poll ending at ``window_end`` (a whole minute); returns the number of rows, 0 for an empty poll."""
        if window_end.second or window_end.microsecond:
            raise ValueError("a poll window ends on a whole minute")
        make_folder(self.spark, self.landing)
        # Readers skip names that start with an underscore.
        staged = f"{self.landing}/_staged-{uuid.uuid4().hex}"
        landed = Observation()
        rows = self.pending(source, window_end)
        rows.observe(landed, F.count(F.lit(1)).alias("n"), F.max("indice").alias("top")).write.parquet(staged)
        if not landed.get.get("n"):
            remove_made_folder(self.spark, staged)
            return 0
        path = f"{self.landing}/increment-{window_end:%Y%m%dT%H%M}-{landed.get['top']}"
        move_folder(self.spark, staged, path)
        self._cursor = landed.get["top"]
        self._made.append(path)
        return landed.get["n"]

    def remove_consumed(self) -> None:
        """Remove the increments this ingest has landed, all but the newest, once a stream has taken them in."""
        for path in self._made[:-1]:
            remove_made_folder(self.spark, path)
        self._made = self._made[-1:]

    def due_windows(self, source: DataFrame, last: dt.datetime | None, now: dt.datetime) -> list[dt.datetime]:
        """Ends of the windows to land by ``now``: one, or several of at most ``CATCH_UP`` each after a longer stop."""
        if last is not None and now - last <= CATCH_UP:
            return [now]
        first = self.pending(source, now).agg(F.min("poll_start")).first()[0]
        ends = []
        while first is not None and first + CATCH_UP < now:
            first += CATCH_UP
            ends.append(first)
        return [*ends, now]

    def poll(
        self,
        read_source: Callable[[], DataFrame],
        on_landed: Callable[[], None] = lambda: None,
        stopped: Callable[[], bool] = lambda: False,
        now: Callable[[], dt.datetime] = dt.datetime.now,
        sleep: Callable[[float], None] = time.sleep,
    ) -> None:
        """Land what each minute brought once it has ended, until ``stopped`` says so.

        ``on_landed`` is called after every increment. ``now`` is the wall
        clock that stamps ``ts_received``. A poll that takes longer than a
        minute delays the next one, which then takes the rows of all minutes
        since; a backlog is taken in several increments.
        """
        last = None
        while not stopped():
            end = now().replace(second=0, microsecond=0)
            for window_end in self.due_windows(read_source(), last, end):
                if self.land(read_source(), window_end):
                    on_landed()
            last, at = end, now()
            sleep(POLL_SECONDS - at.second - at.microsecond / 1e6)

    def landed(self) -> DataFrame:
        """Every landed row, read back."""
        make_folder(self.spark, self.landing)
        return read_landing(self.spark, self.landing)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Every landed row of every increment folder, read back."""
    return spark.read.schema(landed_schema()).option("recursiveFileLookup", "true").parquet(landing)


def stream_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing area as a file stream: each new increment's rows."""
    return spark.readStream.schema(landed_schema()).option("recursiveFileLookup", "true").parquet(landing)


def window_ends(first: dt.datetime, last: dt.datetime, count: int) -> list:
    """``count`` whole-minute poll window ends spread evenly so the last one follows ``last``."""
    start = first.replace(second=0, microsecond=0)
    stop = last.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    span = (stop - start).total_seconds() / 60
    out = []
    for i in range(1, count + 1):
        minutes = int(round(span * i / count))
        out.append(start + dt.timedelta(minutes=minutes))
    out[-1] = stop
    return sorted(set(out))


__all__ = ["Ingest", "LANDED_COLUMNS", "landed_schema", "read_landing", "stream_landing", "window_ends", "with_poll_start"]
