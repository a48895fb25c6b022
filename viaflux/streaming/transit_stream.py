"""The live transit load: landed source increments -> the stored raw and aggr tables.

One Structured Streaming query reads the landing area of ``ingest.Ingest``.
For each micro-batch it

* conforms every row, derives its travel time and adds it to the stored raw
  table at once;
* publishes per-minute route rollups with the count-based hold-back of
  ``holdback``: released minutes go to the stored aggr table, and what stays
  open is written for the next batch to go on from.

Every write is keyed by the batch: its load id in the stored tables, its
number in the folders of releases and open minutes. A batch that runs again
after a failure reads the same earlier state and overwrites what it had
written, so nothing is stored twice. Live rows are ordinary rows of both
tables: day scans, deletions and reloads see them like any other.

A batch reads the state of the one before it and nothing older, so it costs
the same however long the load has been running. A flush publishes every
minute still open, so nothing is lost when the stream is stopped for good.
``on_release`` lets a caller act on what each batch published (the live
series refresh uses it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.operators.transits import source_raw
from viaflux.schemas import AGGR_COLUMNS, RAW_COLUMNS
from viaflux.sources.store import AGGR_TABLE, RAW_TABLE, TransitStore
from viaflux.streaming import holdback as hb
from viaflux.streaming.ingest import Ingest, stream_landing
from viaflux.workspace import make_folder, names_in, path_exists, read_written, remove_made_folder

RELEASED_COLUMNS = (
    "Source long, Destination long, Date string, Time string, AHT long, Travel_Time long, poll_start timestamp_ntz"
)
OPEN_SCHEMA = "Date string, Time string, Source long, Destination long, n long, t long"


def release_number(batch_id: int, flushed: bool = False) -> int:
    """The number under which a batch, or the flush after it, publishes: even for batches, odd for flushes."""
    return 2 * batch_id + flushed


def poll_of(poll_start: Column) -> Column:
    """Poll number of a poll start: whole minutes since the epoch, read from the
    wall-clock fields so the session time zone never matters."""
    return (
        F.unix_date(F.to_date(poll_start)).cast("long") * 1440
        + F.hour(poll_start) * 60
        + F.minute(poll_start)
    ).cast("long")


def poll_start_of(poll: Column) -> Column:
    """Back from a poll number to its start, as TIMESTAMP_NTZ."""
    day = F.date_from_unix_date(F.floor(poll / 1440).cast("int"))
    minute = F.pmod(poll, F.lit(1440))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.floor(minute / 60), F.pmod(minute, F.lit(60)), F.lit(0)
    )


def landed_to_raw(landed: DataFrame, keep=("poll_start",)) -> DataFrame:
    """Landed source rows as raw rows with travel time, keeping ``keep`` columns."""
    return source_raw(landed, keep=keep)


class TransitStream:
    """Loads one landing area into ``store``, with the hold-back of minute rollups.

    ``root`` is a folder of this stream for its checkpoint, its releases and
    its open minutes. Without a store only the releases are written. ``name``
    tells the loads of several streams into one store apart.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        store: TransitStore | None = None,
        hold_back: int = hb.HOLD_BACK,
        on_release: Callable[[DataFrame, int], None] | None = None,
        name: str = "live",
    ):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.store = store
        self.hold_back = hold_back
        self.on_release = on_release
        self.name = name
        self._made: list[str] = []

    def run_available(self) -> None:
        """Load everything landed so far, then stop."""
        query = (
            stream_landing(self.spark, self.landing)
            .writeStream.foreachBatch(self._load)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # ---- one micro-batch ------------------------------------------------------------

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        raw = landed_to_raw(batch)
        number = release_number(batch_id)
        if self.store is not None:
            self.store.write_load(RAW_TABLE, raw.select(*RAW_COLUMNS), f"{self.name}-{number}")
        # Rows of single transits are never held: only their sums per poll, minute and route.
        rows = hb.poll_rollups(raw.withColumn("poll", poll_of(F.col("poll_start")))).persist()
        try:
            released, still_open = hb.hold_back_step(rows, self._left_open(batch_id), self.hold_back)
            self._publish(released.withColumn("poll_start", poll_start_of(F.col("release_poll"))), number)
            still_open.write.mode("overwrite").parquet(self._open_path(batch_id))
        finally:
            rows.unpersist()
        self._made.append(self._open_path(batch_id))
        # A batch that runs again needs the state before it; older ones are done with.
        for path in self._made[:-2]:
            remove_made_folder(self.spark, path)
        self._made = self._made[-2:]

    def _open_path(self, batch_id: int) -> str:
        return f"{self.root}/open/{batch_id}"

    def _flush_path(self, batch_id: int) -> str:
        return f"{self.root}/flushes/{batch_id}"

    def _left_open(self, batch_id: int) -> DataFrame | None:
        """What the previous batch left open; nothing if it was the first or a flush followed it."""
        if batch_id == 0:
            return None
        if path_exists(self.spark, self._flush_path(batch_id - 1)):
            # One that a crash cut short is completed here.
            self._complete_flush(batch_id - 1)
            return None
        return self.spark.read.schema(OPEN_SCHEMA).parquet(self._open_path(batch_id - 1))

    def _publish(self, released: DataFrame, number: int) -> None:
        """Write what is released, then add it to the stored table from there."""
        path = f"{self.root}/releases/release={number}"
        released.select(*AGGR_COLUMNS, "poll_start").write.mode("overwrite").parquet(path)
        written = self.spark.read.schema(RELEASED_COLUMNS).parquet(path)
        if self.store is not None:
            self.store.write_load(AGGR_TABLE, written, f"{self.name}-{number}")
        if self.on_release is not None:
            self.on_release(written.select(*AGGR_COLUMNS), number)

    # ---- stopping for good --------------------------------------------------------------

    def flush(self) -> None:
        """Publish every bucket the hold-back still keeps open (after the last batch).

        The stream may be started again later; it then begins without open buckets.
        """
        last = max((int(name) for name in names_in(self.spark, f"{self.root}/open")), default=None)
        if last is not None:
            # The record comes first: a restart that finds it completes the flush.
            make_folder(self.spark, self._flush_path(last))
            self._complete_flush(last)

    def _complete_flush(self, last: int) -> None:
        done = f"{self._flush_path(last)}/done"
        if not path_exists(self.spark, done):
            left = self.spark.read.schema(OPEN_SCHEMA).parquet(self._open_path(last))
            self._publish(hb.flush(left).withColumn("poll_start", F.lit(None).cast("timestamp_ntz")), release_number(last, True))
            make_folder(self.spark, done)

    # ---- reading the releases -------------------------------------------------------------

    def releases(self) -> DataFrame:
        """Every published row: the aggr columns and ``poll_start``, the poll that released it (NULL for a flush)."""
        return read_written(self.spark, f"{self.root}/releases", RELEASED_COLUMNS).select(*AGGR_COLUMNS, "poll_start")


def load_live(ingest: Ingest, stream: TransitStream, read_source: Callable[[], DataFrame], **clock) -> None:
    """Poll the source every minute, load what it brings and, once stopped, publish what is still open.

    ``clock`` takes ``stopped``, ``now`` and ``sleep`` of ``Ingest.poll``. An
    increment is removed after the stream has loaded it and the next one. A
    later call with the same folders goes on where this one stopped, also
    after a crash.
    """

    def load() -> None:
        stream.run_available()
        ingest.remove_consumed()

    # What a crash left landed but not loaded; without any, the stream has nothing to read yet.
    if ingest.cursor():
        stream.run_available()
    ingest.poll(read_source, load, **clock)
    stream.flush()
