"""Table jobs that load the stored ``raw`` and ``aggr`` tables.

* ``load_csv``: landed CSV extract lines -> raw and aggr, appended (loading
  the same lines twice stores them twice); rejected lines are quarantined.
* ``recover_extracts``: add from extract lines only the transits that raw lacks.
* ``reload_day`` / ``backfill``: replace whole days of raw and aggr from the
  source table; rerunning leaves the same tables, and a day without source
  rows ends up empty in both.
* ``close_days``: replace the days that a live load brought in the same way,
  and report what that merged.
* ``repair_days``: compare stored rollups with the source and replace the
  days that differ.
* ``export_csv``: one day's normalised extract as headerless CSV files that
  ``load_csv`` reads back; no table is touched.

Each job writes its raw rows first and builds the rollup from what it wrote,
so the rollup never parses a line or computes a travel time again and only
its aggregate shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.functions.fields import csv_field
from viaflux.functions.temporal import padded_date, padded_time
from viaflux.operators.rollup import compare_rollups, route_minute_rollup
from viaflux.operators.transits import conform_raw, source_to_raw, with_travel_time
from viaflux.schemas import RAW_TRANSIT_COLUMNS
from viaflux.sources.extracts import csv_scan, extract_quarantine
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT, DEFAULT_STATION, transit_filter
from viaflux.sources.store import AGGR_TABLE, RAW_TABLE, TransitStore
from viaflux.workspace import stored


def load_csv(store: TransitStore, lines: DataFrame) -> None:
    """Load landed extract lines into raw and aggr, recomputing travel time.

    Creates the tables when absent, appends every good line to raw (any old
    sixteenth field is replaced), appends the rollup of those rows to aggr and
    appends the bad lines to the quarantine table. Text fields stay verbatim,
    so an unpadded date forms its own day.
    """
    store.create()
    raw = stored(with_travel_time(csv_scan(lines)), "extract-transits")
    store.append_raw(raw)
    store.append_aggr(route_minute_rollup(raw))
    store.quarantine(extract_quarantine(lines))


def _padded(transits: DataFrame) -> DataFrame:
    """Transits with real dates and times written as the source's are."""
    return transits.withColumns(
        {c: padded_date(c) for c in ("D_Date", "D_Obu_Entry_Date")} | {c: padded_time(c) for c in ("T_Time", "T_Obu_Entry_Time")}
    )


def recover_extracts(store: TransitStore, lines: DataFrame) -> DataFrame:
    """Add the transits of landed extract lines that raw lacks, and roll their days up anew.

    A transit is known when a raw row has the same fifteen values, NULLs being
    equal; an unknown one is added once, however many lines carry it. Bad lines
    go to the quarantine table. Returns one row per file: its lines, the
    rejected ones, the transits it brought (those in several files count for
    the first) and all other lines as known.

    Only the days that the extracts name are read from raw. The days' rollups
    are replaced before the transits are added, so a run that fails in between
    leaves them to be added by the next; a run after that adds nothing.
    """
    rejected = stored(extract_quarantine(lines), "rejected-lines")
    store.quarantine(rejected)
    found = _padded(csv_scan(lines)).groupBy(*RAW_TRANSIT_COLUMNS).agg(F.min("path").alias("path"))
    found = stored(with_travel_time(found, keep=("path",)), "extract-transits")
    # One value per transit day that the files name.
    days = [row[0] for row in found.select("D_Date").distinct().collect()]
    held = store.raw().where(F.col("D_Date").isin(days) | F.col("D_Date").isNull()).alias("held")
    same = [F.col(f"found.{c}").eqNullSafe(F.col(f"held.{c}")) for c in RAW_TRANSIT_COLUMNS]
    added = stored(found.alias("found").join(held, same, "left_anti"), "recovered-transits")
    gained = [row[0] for row in added.select("D_Date").distinct().collect() if row[0] is not None]
    whole = store.raw().where(F.col("D_Date").isin(gained)).unionByName(added.drop("path"))
    store.replace_days(AGGR_TABLE, route_minute_rollup(whole), gained)
    store.append_raw(added)
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    for name, rows in (("rejected", rejected), ("added", added)):
        counts = counts.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias(name)), "path", "left")
    report = counts.na.fill(0)
    return report.withColumn("known", F.col("n_lines") - F.col("rejected") - F.col("added"))


def day_list(start: str, end_exclusive: str) -> list[str]:
    """Calendar days from ``start`` up to but not including ``end_exclusive`` (empty when start >= end)."""
    first = dt.date.fromisoformat(start)
    stop = dt.date.fromisoformat(end_exclusive)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((stop - first).days)]


def replace_days_from_source(
    store: TransitStore,
    messages: DataFrame,
    days: list[str],
    station=DEFAULT_STATION,
    lane_limit=DEFAULT_LANE_LIMIT,
) -> None:
    """Make ``days`` of raw and aggr hold exactly what the source has for them.

    One job for all days: the day filter reaches the source scan, raw is
    overwritten per day partition, and the rollup reads back only those
    partitions. Days the source has no rows for are cleared in both tables.
    """
    if not days:
        return
    store.create()
    wanted = messages.where(F.col("d_data_c").isin([dt.date.fromisoformat(d) for d in days]))
    store.replace_days(RAW_TABLE, source_to_raw(wanted, station, lane_limit), days)
    written = store.raw().where(F.col("D_Date").isin(days))
    store.replace_days(AGGR_TABLE, route_minute_rollup(written), days)


def reload_day(store: TransitStore, messages: DataFrame, day: str, **filter_args) -> None:
    """Idempotently replace one day of raw and aggr from the source."""
    replace_days_from_source(store, messages, [day], **filter_args)


def backfill(store: TransitStore, messages: DataFrame, start: str, today: str | None = None, **filter_args) -> list[str]:
    """Reload every day from ``start`` through the day before ``today``; returns the days.

    ``today`` defaults to the current date. When ``start`` is not before it nothing happens.
    """
    days = day_list(start, today or dt.date.today().isoformat())
    replace_days_from_source(store, messages, days, **filter_args)
    return days


def _published(aggr: DataFrame, prefix: str) -> DataFrame:
    """Rows and vehicles of each day of aggr."""
    counts = aggr.groupBy("Date").agg(F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("AHT").alias(f"{prefix}_vehicles"))
    return counts.withColumnRenamed("Date", "D_Date")


def close_days(store: TransitStore, messages: DataFrame, days: list[str] | None = None, **filter_args) -> DataFrame:
    """Replace days that were loaded live by a clean reload, and report what that merged.

    ``days`` defaults to all with live rows. A live load publishes a minute
    again for every late row and writes small files for every poll; closing
    leaves one row per minute and route, and a few files. Returns one row per
    day with raw rows: their number, and the rows and vehicles of aggr before
    and after. Close a day once its load has taken in all of it: transits that
    arrive later are added to the closed day.
    """
    days = store.live_days() if days is None else days
    live = stored(_published(store.aggr().where(F.col("Date").isin(days)), "live"), "live-days")
    replace_days_from_source(store, messages, days, **filter_args)
    raw = store.raw().where(F.col("D_Date").isin(days)).groupBy("D_Date").agg(F.count(F.lit(1)).alias("raw_rows"))
    closed = _published(store.aggr().where(F.col("Date").isin(days)), "closed")
    report = raw.join(live, "D_Date", "left").join(closed, "D_Date", "left").na.fill(0)
    return report.select("D_Date", "raw_rows", "live_rows", "live_vehicles", "closed_rows", "closed_vehicles")


def repair_days(store: TransitStore, fresh: DataFrame) -> DataFrame:
    """Replace the days of aggr that differ from ``fresh``, a rollup of the source; report every day.

    Days that ``fresh`` has no rows for stay as they are, as the source may no
    longer hold them. A second run replaces nothing. Returns one row per day
    found on either side: both vehicle counts before the repair, the keys that
    differed and whether the day was replaced.
    """
    fresh = stored(fresh, "source-rollup")
    compared = stored(compare_rollups(store.aggr(), fresh), "compared-days")
    stale = (F.col("differing_keys") > 0) & F.col("in_source")
    # One value per calendar day.
    days = [row[0] for row in compared.where(stale).select("Date").collect()]
    store.replace_days(AGGR_TABLE, fresh.where(F.col("Date").isin(days)), days)
    return compared.select(
        F.col("Date").alias("d_date"), "stored_vehicles", "source_vehicles", "differing_keys", stale.alias("reloaded")
    )


def csv_lines(messages: DataFrame, day: str, station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT) -> DataFrame:
    """One day's filtered, normalised extract as headerless 15-field CSV lines."""
    rows = conform_raw(
        transit_filter(messages, station, lane_limit).where(F.col("d_data_c") == F.lit(day).cast("date"))
    )
    return rows.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in RAW_TRANSIT_COLUMNS]).alias("line"))


def export_csv(messages: DataFrame, day: str, path: str, **filter_args) -> None:
    """Write one day's extract as headerless CSV text files under ``path``."""
    csv_lines(messages, day, **filter_args).write.mode("errorifexists").text(path)
