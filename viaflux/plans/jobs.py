"""Table jobs over a folder of input tables, each run on a fresh dataset.

Every function takes ``(spark, data_dir)``, creates a new dataset (catalog
database) in a new folder under the session's shared checkpoint folder,
runs the job over the whole input tables and returns what the job left in
its tables, read back lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux import workspace
from viaflux.operators import quality
from viaflux.operators.rollup import rollup_history_as_aggr, route_minute_rollup, station_minute_rollup
from viaflux.operators.transits import source_to_raw as conform_source
from viaflux.plans import loading, reports, tables
from viaflux.sources.extracts import csv_scan as parse_lines
from viaflux.sources.extracts import extract_quarantine as rejected_lines
from viaflux.sources.store import AGGR_TABLE, RAW_TABLE, TransitStore

DEFAULT_DAY = "2026-03-23"
DEFAULT_BACKFILL_START = "2026-03-02"
DEFAULT_TODAY = "2026-04-13"


def fresh_store(spark: SparkSession, purpose: str) -> TransitStore:
    """A new, empty dataset in its own folder under the shared checkpoint folder."""
    folder = workspace.fresh_folder(spark, purpose)
    database = f"{purpose}_{uuid.uuid4().hex[:10]}"
    return TransitStore(spark, database, f"{folder}/warehouse").create()


def _all_days(store: TransitStore, messages: DataFrame) -> None:
    """Load every day of the source into an empty raw table, one partition per day."""
    store.append_raw(conform_source(messages))


# ---- landed CSV extracts -------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good landed CSV lines parsed into the sixteen raw columns, with path and line number;
    the bad lines go to a quarantine table with their path, line number and text."""
    lines = tables.extract_lines(spark, data_dir)
    store = fresh_store(spark, "csv_scan")
    store.quarantine(rejected_lines(lines))
    return parse_lines(lines)


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines the loader rejects, with the reason and field count."""
    return rejected_lines(tables.extract_lines(spark, data_dir))


def load_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines once into empty tables; returns aggr read back."""
    store = fresh_store(spark, "load_csv")
    loading.load_csv(store, tables.extract_lines(spark, data_dir))
    return store.aggr()


def recover_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored tables from the source, then add the transits that only the landed
    extracts have; returns what each file brought."""
    store = fresh_store(spark, "recover")
    _all_days(store, tables.lane_messages(spark, data_dir))
    store.append_aggr(route_minute_rollup(store.raw()))
    return loading.recover_extracts(store, tables.extract_lines(spark, data_dir))


# ---- day reloads from the source -------------------------------------------------


def reload_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Replace one day of raw and aggr from the source (twice, to show a rerun changes
    nothing); returns that day of aggr read back."""
    store = fresh_store(spark, "reload_day")
    messages = tables.lane_messages(spark, data_dir)
    loading.reload_day(store, messages, day)
    loading.reload_day(store, messages, day)
    return store.aggr().where(F.col("Date") == F.lit(day))


def backfill_days(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_BACKFILL_START, today: str = DEFAULT_TODAY
) -> DataFrame:
    """Reload every day from ``start`` through yesterday; returns the aggr rows of those days."""
    store = fresh_store(spark, "backfill")
    days = loading.backfill(store, tables.lane_messages(spark, data_dir), start, today)
    return store.aggr().where(F.col("Date").isin(days))


def repair_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load aggr with the rollup history, then replace the days that disagree with the source
    of all plazas; returns what was compared and replaced, day by day."""
    store = fresh_store(spark, "repair")
    store.append_aggr(rollup_history_as_aggr(tables.minute_rollups(spark, data_dir)))
    stations = tables.toll_plazas(spark, data_dir).select("n_station")
    return loading.repair_days(store, station_minute_rollup(tables.lane_messages(spark, data_dir), stations))


def source_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table for every day of the source; returns it read back."""
    store = fresh_store(spark, "source_to_raw")
    _all_days(store, tables.lane_messages(spark, data_dir))
    return store.raw()


def raw_day_scan(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Build raw for every day, then read back one day in time order."""
    store = fresh_store(spark, "raw_day_scan")
    _all_days(store, tables.lane_messages(spark, data_dir))
    return store.raw_day(day)


def csv_export(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Export one day's extract as headerless CSV; returns the written lines read back."""
    path = workspace.fresh_folder(spark, "csv_export")
    loading.export_csv(tables.lane_messages(spark, data_dir), day, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---- stored-table operations ---------------------------------------------------


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rollup history to an empty aggr table twice; returns aggr read back."""
    store = fresh_store(spark, "table_append")
    history = rollup_history_as_aggr(tables.minute_rollups(spark, data_dir))
    store.append_aggr(history)
    store.append_aggr(history)
    return store.aggr()


def day_delete(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load aggr with the rollup history and raw with every source day, delete one day
    from both; returns aggr read back."""
    store = fresh_store(spark, "day_delete")
    store.append_aggr(rollup_history_as_aggr(tables.minute_rollups(spark, data_dir)))
    _all_days(store, tables.lane_messages(spark, data_dir))
    store.delete_day(day)
    return store.aggr()


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, drop and recreate the tables; returns one row per step and table
    with whether it exists and how many rows it holds."""
    store = fresh_store(spark, "lifecycle")
    status = []

    def record(step: str) -> None:
        for table in (RAW_TABLE, AGGR_TABLE):
            present = store.exists(table)
            rows = store.table(table).count() if present else None
            status.append((step, table, present, rows))

    record("create")
    store.create()
    record("create again")
    _all_days(store, tables.lane_messages(spark, data_dir))
    store.append_aggr(rollup_history_as_aggr(tables.minute_rollups(spark, data_dir)))
    record("load")
    store.drop_table(RAW_TABLE)
    store.drop_table(RAW_TABLE)
    record("drop raw")
    store.create()
    record("create after drop")
    return spark.createDataFrame(
        status, "step string, table_name string, present boolean, n_rows long"
    )


# ---- series table -------------------------------------------------------------------


def series_all_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every plaza's series at every scope and day to a series table (partitioned by
    day) and return it read back."""
    path = f"{workspace.fresh_folder(spark, 'series')}/series"
    rows = reports.all_scope_series(spark, data_dir)
    rows.hint("rebalance", "d_date").write.partitionBy("d_date").parquet(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return spark.read.schema(schema).parquet(path).select(*rows.columns)


# ---- reports over raw rows ---------------------------------------------------------


def transit_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts over the transits of every source day."""
    return quality.transit_quality_audit(tables.lane_messages(spark, data_dir))


def route_daily_median_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median positive travel time per route and day, with exact count, min and max."""
    return quality.route_daily_median_travel(conform_source(tables.lane_messages(spark, data_dir)))
