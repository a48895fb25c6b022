"""Streaming jobs over a folder of input tables, run as catch-up runs.

The source table stands in for the relational source. Each job lands the
source's rows in three poll windows spread over the whole span of
``ts_received``. After each landing a new stream over the same folders goes
on from the checkpoint of the last one, as after a restart; one landing is
also followed by a new ingest, which has to find the cursor again. The
results are read back from the tables the streams wrote; per-poll semantics
come from each row's ``poll_start``, so they do not depend on how many
windows a run covers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux import workspace
from viaflux.operators.rollup import fastest_positive
from viaflux.plans import loading, tables
from viaflux.plans.jobs import fresh_store
from viaflux.schemas import AGGR_COLUMNS, MINUTE_ROLLUP_COLUMNS
from viaflux.sources.store import TransitStore
from viaflux.streaming import rollup_stream
from viaflux.streaming.ingest import Ingest, stream_landing, window_ends
from viaflux.streaming.live_series import TollView
from viaflux.streaming.transit_stream import TransitStream

# Landing rounds of a catch-up run; the ingest is restarted after the second.
ROUNDS = 3
RESTARTED_ROUND = 1
MAIN_STATION = 6


def _rounds(messages: DataFrame) -> list:
    span = messages.agg(F.min("ts_received"), F.max("ts_received")).first()
    return [] if span[0] is None else window_ends(span[0], span[1], ROUNDS)


def _land_and_run(spark: SparkSession, data_dir: str, root: str, after_each: Callable[[str], None]) -> Ingest:
    """Land the source round by round; call ``after_each(landing)`` after every round."""
    messages = tables.lane_messages(spark, data_dir)
    ingest = Ingest(spark, f"{root}/landing")
    for i, end in enumerate(_rounds(messages)):
        ingest.land(messages, end)
        if i == RESTARTED_ROUND:
            ingest = Ingest(spark, f"{root}/landing")
        after_each(f"{root}/landing")
    return ingest


def _transit_stream(
    spark: SparkSession,
    data_dir: str,
    purpose: str,
    store: TransitStore | None = None,
    on_release: Callable[[DataFrame, int], None] | None = None,
) -> TransitStream:
    """The whole live load of the source, final flush included."""
    root = workspace.fresh_folder(spark, purpose)
    stream = lambda landing: TransitStream(spark, landing, f"{root}/stream", store, on_release=on_release)
    _land_and_run(spark, data_dir, root, lambda landing: stream(landing).run_available())
    last = stream(f"{root}/landing")
    last.flush()
    return last


# ---- ingest and raw sink ---------------------------------------------------------


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every filtered source row exactly once above a persisted cursor; returns the landed rows."""
    return _land_and_run(spark, data_dir, workspace.fresh_folder(spark, "ingest"), lambda landing: None).landed()


def stream_raw_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rows into the stored raw table exactly once; returns it read back."""
    store = fresh_store(spark, "stream_raw")
    _transit_stream(spark, data_dir, "stream_raw", store)
    return store.raw()


# ---- hold-back publication ----------------------------------------------------------


def stream_holdback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollups the stream published during its polls, with the poll that released them."""
    released = _transit_stream(spark, data_dir, "holdback").releases()
    return released.where(F.col("poll_start").isNotNull()).select("poll_start", *AGGR_COLUMNS)


def stream_final_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollups published by the final flush after the last poll."""
    return _transit_stream(spark, data_dir, "flush").releases().where(F.col("poll_start").isNull()).select(*AGGR_COLUMNS)


def stream_transit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole live load into the stored tables; returns every published aggr row read back."""
    store = fresh_store(spark, "transit_load")
    _transit_stream(spark, data_dir, "transit_load", store)
    return store.aggr()


def close_live_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source live into the stored tables, then close every day with a clean reload;
    returns what closing merged, day by day."""
    store = fresh_store(spark, "close_live")
    _transit_stream(spark, data_dir, "close_live", store)
    return loading.close_days(store, tables.lane_messages(spark, data_dir))


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes and routes published more than once, with their merged totals."""
    merged = _transit_stream(spark, data_dir, "late_data").releases().groupBy("Date", "Time", "Source", "Destination").agg(
        F.sum("AHT").cast("long").alias("AHT"),
        fastest_positive("Travel_Time", "Travel_Time"),
        F.count(F.lit(1)).alias("n_releases"),
    )
    return merged.where(F.col("n_releases") >= 2).select(*AGGR_COLUMNS, "n_releases")


# ---- event-time rollups ------------------------------------------------------------


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute event-time windows per route that keep accumulating; the final rollup."""
    root = workspace.fresh_folder(spark, "minute_stream")
    rollups = rollup_stream.MinuteRollups(spark, f"{root}/rollups")
    _land_and_run(spark, data_dir, root, lambda landing: rollups.run_available(stream_landing(spark, landing)))
    return rollups.windows()


def stream_rollup_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows with a 30-minute lateness limit: bounded state, very late rows dropped."""
    root = workspace.fresh_folder(spark, "bounded_stream")

    def run(landing: str) -> None:
        rolled = rollup_stream.bounded_rollup_stream(stream_landing(spark, landing))
        rollup_stream.run_available(rolled, f"{root}/changelog", f"{root}/checkpoint")

    _land_and_run(spark, data_dir, root, run)
    return rollup_stream.latest_windows(spark, f"{root}/changelog")


# ---- live series -----------------------------------------------------------------------

ROLLUP_CHUNKS = 3


def live_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rollup history in chunks; each batch refreshes the toll view of the days it
    touched. Returns the series table after the stream."""
    root = workspace.fresh_folder(spark, "live_series")
    history = tables.minute_rollups(spark, data_dir)
    view = TollView(spark, tables.toll_plazas(spark, data_dir), f"{root}/view")
    chunk = F.pmod(F.xxhash64(*MINUTE_ROLLUP_COLUMNS), F.lit(ROLLUP_CHUNKS))
    for i in range(ROLLUP_CHUNKS):
        history.where(chunk == i).write.mode("append").parquet(f"{root}/landing")
        query = (
            spark.readStream.schema(history.schema)
            .parquet(f"{root}/landing")
            .writeStream.foreachBatch(view.refresh)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return view.series()


def online_toll_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live load of the main plaza's station into the stored tables, with its toll view kept
    current: what each batch releases is merged into the days it touches. Returns the series
    table after the final flush."""
    plazas = tables.toll_plazas(spark, data_dir).where(F.col("n_station") == MAIN_STATION)
    # A minute's merged travel time is the fastest known one of all its releases.
    view = TollView(spark, plazas, f"{workspace.fresh_folder(spark, 'online_view')}/view", ignore_unknown=True)
    store = fresh_store(spark, "online_view")
    _transit_stream(spark, data_dir, "online_view", store, lambda rows, number: view.refresh(_as_history(rows), number))
    return view.series()


def _as_history(aggr: DataFrame) -> DataFrame:
    return aggr.select(
        F.col("Source").alias("n_source"),
        F.col("Destination").alias("n_destination"),
        F.col("Date").alias("d_date"),
        F.col("Time").alias("t_time"),
        F.col("AHT").alias("aht"),
        F.col("Travel_Time").alias("travel_time"),
    )
