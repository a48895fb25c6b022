"""Event-time minute rollups of streamed transits.

``MinuteRollups`` keeps every window open: a row for any minute, however
late, updates that minute's count, so the final result equals the batch
rollup of the same rows whatever the poll split. It holds no state between
batches: each batch rolls up its own rows and merges them into the stored
days that they belong to.

``bounded_rollup_stream`` leaves the merging to Spark's state store and keeps
that bounded: a watermark trails the newest event time by a lateness limit,
windows behind it are finalised and evicted, and rows for them are dropped.
It runs in update mode. Each micro-batch appends the windows it changed,
keyed by batch id, to a changelog table; the current rollup is the latest
version of every window (``latest_windows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.operators.rollup import compact_aggr, fastest_positive, route_minute_rollup, vehicle_count
from viaflux.operators.transits import source_raw
from viaflux.streaming.merged_days import MergedDays
from viaflux.workspace import read_written

ROLLUP_SCHEMA = "Source long, Destination long, Date string, Time string, AHT long, Travel_Time long"
CHANGELOG_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, Source long, Destination long, "
    "AHT long, Travel_Time long, batch_id long"
)
WINDOW_COLUMNS = ["window_start", "window_end", "Source", "Destination", "AHT", "Travel_Time"]


def event_seconds() -> Column:
    """Event time as wall-clock seconds since the epoch: transit date plus time of day."""
    return F.unix_date(F.col("d_data_c")).cast("long") * 86400 + F.pmod(F.col("t_hora_c"), F.lit(86400))


def _ntz(seconds: Column) -> Column:
    """Wall-clock seconds since the epoch as TIMESTAMP_NTZ, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    s = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60), F.pmod(s, F.lit(60))
    )


def _rollup_input(landed: DataFrame) -> DataFrame:
    raw = source_raw(landed, keep=("d_data_c", "t_hora_c"))
    return raw.where(
        F.col("t_hora_c").isNotNull() & F.col("N_Source").isNotNull() & F.col("N_Destination").isNotNull()
    ).select(
        # A TIMESTAMP whose UTC reading is the wall-clock time: whole-minute
        # windows and the watermark then never depend on the session zone.
        F.timestamp_seconds(event_seconds()).alias("event_time"),
        F.col("N_Source").alias("Source"),
        F.col("N_Destination").alias("Destination"),
        "N_Message",
        "Travel_Time_Second",
    )


def bounded_rollup_stream(landed: DataFrame, lateness: str = "30 minutes") -> DataFrame:
    """Streaming per-minute route rollup whose state trails the newest event time by ``lateness``."""
    rows = _rollup_input(landed).withWatermark("event_time", lateness)
    return rows.groupBy(F.window("event_time", "1 minute"), "Source", "Destination").agg(vehicle_count(), fastest_positive())


class MinuteRollups:
    """A stream of minute rollups without a lateness limit, kept day by day in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.days = MergedDays(spark, f"{path}/days", "Date", ROLLUP_SCHEMA, compact_aggr)

    def run_available(self, landed: DataFrame) -> None:
        """Merge in everything that the stream ``landed`` has, then stop."""
        query = (
            landed.writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        rolled = route_minute_rollup(source_raw(batch)).persist()
        try:
            # One value per calendar day that the batch touches.
            days = [row[0] for row in rolled.select("Date").distinct().collect()]
            self.days.merge_in(rolled, days, batch_id)
        finally:
            rolled.unpersist()

    def windows(self) -> DataFrame:
        """One row per one-minute window and route."""
        start = F.to_timestamp_ntz(F.concat_ws(" ", "Date", "Time"), F.lit("yyyy-MM-dd HH:mm"))
        rows = self.days.rows().withColumn("window_start", start)
        return rows.withColumn("window_end", F.col("window_start") + F.expr("interval 1 minute")).select(*WINDOW_COLUMNS)


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending changed windows, keyed by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            _ntz(F.unix_seconds(F.col("window.start"))).alias("window_start"),
            _ntz(F.unix_seconds(F.col("window.end"))).alias("window_end"),
            "Source",
            "Destination",
            "AHT",
            "Travel_Time",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def run_available(rolled: DataFrame, changelog: str, checkpoint: str) -> None:
    """Process everything available in update mode, appending to the changelog, then stop."""
    query = (
        rolled.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(changelog))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_windows(spark: SparkSession, changelog: str) -> DataFrame:
    """The current rollup: the latest version of every (window, route) in the changelog."""
    log = read_written(spark, changelog, CHANGELOG_SCHEMA)
    latest = log.groupBy("window_start", "Source", "Destination").agg(
        F.max_by(F.struct("window_end", "AHT", "Travel_Time"), "batch_id").alias("v")
    )
    return latest.select(
        "window_start", "v.window_end", "Source", "Destination", "v.AHT", "v.Travel_Time"
    )
