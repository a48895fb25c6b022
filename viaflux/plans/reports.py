"""Read-only reports over a folder of input tables.

Each function takes ``(spark, data_dir)`` - ``data_dir`` holds the input
tables - and returns a lazy DataFrame over the whole tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.operators import arrivals, incidents, panels, rollup, routes, series, transits
from viaflux.operators.series import MEMBER_COLUMNS
from viaflux.plans import tables
from viaflux.sources import lane_messages as lm
from viaflux.sources.topology import route_catalog as catalog_of
from viaflux.workspace import stored

DEFAULT_DAY = "2026-03-23"
DEFAULT_SCOPE_SOURCE = 14


# ---- transits -------------------------------------------------------------


def transit_filter(spark: SparkSession, data_dir: str, station=lm.DEFAULT_STATION, lane_limit=lm.DEFAULT_LANE_LIMIT) -> DataFrame:
    """Completed transits of one plaza station on its toll lanes, all columns unchanged."""
    return lm.transit_filter(tables.lane_messages(spark, data_dir), station, lane_limit)


def conform_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row as a raw row (no filter, no travel time)."""
    return transits.conform_raw(tables.lane_messages(spark, data_dir))


def normalize_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text forms of every source row's dates and times, keyed by indice."""
    return transits.normalize_temporal(tables.lane_messages(spark, data_dir))


def travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel time in seconds of every source row, keyed by indice."""
    return transits.travel_time_by_index(tables.lane_messages(spark, data_dir))


def minute_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and minute bucket of every source row, keyed by indice."""
    return transits.minute_bucket(tables.lane_messages(spark, data_dir))


def raw_transits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table's rows for every day of the source (filter, conform, travel time)."""
    return transits.source_to_raw(tables.lane_messages(spark, data_dir))


def day_extract(spark: SparkSession, data_dir: str, day=DEFAULT_DAY, cursor=0) -> DataFrame:
    """One day's filtered transits above a cursor, in transit-time order (Parquet source)."""
    return lm.day_extract(tables.lane_messages(spark, data_dir), day, cursor)


# ---- rollups --------------------------------------------------------------


def route_minute_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.route_minute_count(raw_transits(spark, data_dir))


def route_minute_min_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.route_minute_min_travel(raw_transits(spark, data_dir))


def route_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.route_minute_rollup(raw_transits(spark, data_dir))


def count_travel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_transits(spark, data_dir)
    return rollup.count_travel_join(rollup.route_minute_count(raw), rollup.route_minute_min_travel(raw))


def cursor_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next exclusive cursor and row count of each transit day's full extract."""
    return rollup.cursor_high_water(transit_filter(spark, data_dir))


def open_bucket_count(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    return rollup.open_bucket_count(raw_transits(spark, data_dir), threshold)


def release_oldest_buckets(spark: SparkSession, data_dir: str, hold_back: int = 5) -> DataFrame:
    return rollup.release_oldest_buckets(raw_transits(spark, data_dir), hold_back)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rollup history followed by a fresh rollup of the source, duplicates kept."""
    history = rollup.rollup_history_as_aggr(tables.minute_rollups(spark, data_dir))
    return rollup.union_batches(history, route_minute_rollup(spark, data_dir))


def rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.compact_rollups(tables.minute_rollups(spark, data_dir))


def plaza_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute route rollup of every plaza's exit station in one job."""
    messages = tables.lane_messages(spark, data_dir)
    plazas = tables.toll_plazas(spark, data_dir)
    return rollup.plaza_minute_rollup(messages, plazas)


def hourly_rate_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """From source rows straight to each plaza's vehicles-per-hour series.

    The rollup is stored first, as the series takes both its days and its values from it:
    every day from the first to the last with a rollup row, whatever its route or minute.
    """
    messages = tables.lane_messages(spark, data_dir)
    plazas = tables.toll_plazas(spark, data_dir)
    rolled = stored(rollup.plaza_minute_rollup(messages, plazas), "plaza-rollup")
    as_history = rolled.select(
        F.col("plaza").alias("station_plaza"),
        F.col("Source").alias("n_source"),
        F.col("Destination").alias("n_destination"),
        F.col("Date").alias("d_date"),
        F.col("Time").alias("t_time"),
        F.col("AHT").alias("aht"),
        F.col("Travel_Time").alias("travel_time"),
    )
    out = series.series_over_range(
        as_history, plazas, ("total",), station_plaza_column="station_plaza", days_of=as_history
    )
    return out.select("plaza", "d_date", "t_time", "vehicles_per_hour")


# ---- arrivals and routes ------------------------------------------------------


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lane messages arrive per station and day, to choose the live load's hold-back."""
    return arrivals.late_arrival_profile(tables.lane_messages(spark, data_dir))


def missing_message_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message numbers that never arrived from a lane, to be requested again."""
    return arrivals.missing_message_ranges(tables.lane_messages(spark, data_dir))


def plaza_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per plaza and day with the share of each catalog route."""
    return routes.plaza_daily_totals(tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir))


def route_travel_time_percentiles(
    spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Median and 90th-percentile travel minutes per route and hour of day."""
    messages, plazas = tables.lane_messages(spark, data_dir), tables.toll_plazas(spark, data_dir)
    return routes.route_travel_time_percentiles(messages, plazas, first_day, last_day)


def vehicles_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles under way on each plaza's routes at every minute."""
    return routes.vehicles_on_road(tables.lane_messages(spark, data_dir), tables.toll_plazas(spark, data_dir))


# ---- stored rollup history and series ---------------------------------------


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rollup row ordered by day, then minute, both as text."""
    return tables.minute_rollups(spark, data_dir).orderBy("d_date", "t_time")


def aggr_day_scan(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Every stored rollup row of one day, in minute order, nothing merged."""
    rows = tables.minute_rollups(spark, data_dir).where(F.col("d_date") == F.lit(day))
    return rows.orderBy("t_time")


def scope_filter(spark: SparkSession, data_dir: str, source=DEFAULT_SCOPE_SOURCE, destination=None) -> DataFrame:
    return series.scope_filter(tables.minute_rollups(spark, data_dir), source, destination)


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_of(tables.toll_plazas(spark, data_dir))


def route_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.route_semi_join(
        tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir)
    )


def _usable(spark, data_dir):
    return series.usable_rollups(tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir))


def series_input_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usable(spark, data_dir)


def scope_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.scope_minute_volume(_usable(spark, data_dir))


def scope_minute_min_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.scope_minute_min_travel(_usable(spark, data_dir))


def _series(spark, data_dir, scopes, **kw):
    return series.series_over_range(
        tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir), scopes, **kw
    )


def densify_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plaza's per-minute vehicle count on the full grid of every day, 0 where empty."""
    return _series(spark, data_dir, ("total",)).select("plaza", "d_date", "t_time", "aht")


def asof_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog route's latest known travel time at every grid minute of its day."""
    return _series(spark, data_dir, ("route",)).select(
        "plaza", "n_source", "n_destination", "d_date", "t_time", "travel_time"
    )


def hourly_rate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("total",)).select("plaza", "d_date", "t_time", "vehicles_per_hour")


def hourly_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("source",)).select(
        "plaza", "n_source", "d_date", "t_time", "vehicles_per_hour"
    )


def hourly_rate_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("destination",)).select(
        "plaza", "n_destination", "d_date", "t_time", "vehicles_per_hour"
    )


def hourly_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("route",)).select(
        "plaza", "n_source", "n_destination", "d_date", "t_time", "vehicles_per_hour"
    )


def travel_minutes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("source",)).select(
        "plaza", "n_source", "d_date", "t_time", "travel_minutes"
    )


def travel_minutes_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("destination",)).select(
        "plaza", "n_destination", "d_date", "t_time", "travel_minutes"
    )


def travel_minutes_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ("route",)).select(
        "plaza", "n_source", "n_destination", "d_date", "t_time", "travel_minutes"
    )


def travel_minutes_known_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel minutes with unknown (zero) times removed before the per-minute minimum."""
    out = _series(spark, data_dir, ("source", "destination", "route"), ignore_unknown=True)
    return out.select(*MEMBER_COLUMNS, "d_date", "t_time", "travel_minutes")


def all_scope_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plaza's series at every scope and day: rate and travel minutes (NULL at total)."""
    out = _series(spark, data_dir, series.SCOPES)
    travel = F.when(F.col("scope") != "total", F.col("travel_minutes"))
    return out.select(*MEMBER_COLUMNS, "d_date", "t_time", "vehicles_per_hour", travel.alias("travel_minutes"))


def traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a route was unusually slow or empty beside the same weekday of the two weeks before."""
    return incidents.traffic_incidents(tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plaza's total rate for every anchor day beside the same weekday one and two weeks earlier."""
    rollups = tables.minute_rollups(spark, data_dir)
    plazas = tables.toll_plazas(spark, data_dir)
    frames = panels.panels_over_range(rollups, plazas, ("toll",), only_scopes=("total",))
    return frames.select(
        F.col("element").alias("plaza"),
        "anchor_date",
        "weeks_back",
        "d_date",
        "t_time",
        F.col("value").alias("vehicles_per_hour"),
    )


def toll_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.toll_panel(tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir))


def source_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.source_panel(tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir))


def destination_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.destination_panel(
        tables.minute_rollups(spark, data_dir), tables.toll_plazas(spark, data_dir)
    )


def panel_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.panel_by_name(
        tables.panel_requests(spark, data_dir),
        tables.minute_rollups(spark, data_dir),
        tables.toll_plazas(spark, data_dir),
    )
