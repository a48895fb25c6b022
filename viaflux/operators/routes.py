"""Traffic and reliability of the catalog routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions.temporal import SECONDS_PER_DAY, date_text, is_iso_date, minute_hhmm
from viaflux.operators.joins import sized_broadcast
from viaflux.operators.transits import source_travel_column
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT, transit_condition
from viaflux.sources.topology import catalog_routes

ROUTE = ["n_source", "n_destination"]


def plaza_daily_totals(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """Vehicles of each catalog route and day, and their share of the plaza's.

    Every day on which some plaza has traffic lists all routes of all plazas,
    with 0 vehicles where a route had none. Rollups are summed per route and
    day before they meet the catalog.
    """
    routes = sized_broadcast(catalog_routes(plazas).distinct())
    per_route = (
        minute_rollups.where(is_iso_date("d_date")).groupBy("d_date", *ROUTE).agg(F.sum("aht").alias("vehicles"))
    )
    counted = per_route.join(routes, ROUTE)
    # One row for each calendar day, times the catalog: the size of the result.
    grid = counted.select("d_date").distinct().crossJoin(routes)
    totals = grid.join(counted, ["plaza", "d_date", *ROUTE], "left").withColumn(
        "vehicles", F.coalesce("vehicles", F.lit(0)).cast("long")
    )
    of_plaza = F.sum("vehicles").over(Window.partitionBy("plaza", "d_date"))
    return totals.withColumn("plaza_vehicles", of_plaza).select(
        "plaza",
        "d_date",
        *ROUTE,
        "vehicles",
        "plaza_vehicles",
        F.when(F.col("plaza_vehicles") != 0, F.col("vehicles") / F.col("plaza_vehicles")).alias("share"),
    )


def timed_transits(messages: DataFrame, plazas: DataFrame, lane_limit: int = DEFAULT_LANE_LIMIT) -> DataFrame:
    """Transits of the plazas' catalog routes with a known travel time, in seconds, as ``travel``."""
    stations = sized_broadcast(plazas.select(F.col("name").alias("plaza"), F.col("n_station").alias("plaza_station")))
    routes = sized_broadcast(catalog_routes(plazas).distinct())
    return (
        messages.join(stations, F.col("n_estacion_c") == F.col("plaza_station"))
        .where(transit_condition(lane_limit=lane_limit, station_col=F.col("plaza_station")))
        .select(
            "plaza",
            F.col("n_orixen_x").alias("n_source"),
            F.col("n_destino_x").alias("n_destination"),
            "d_data_c",
            "t_hora_c",
            source_travel_column().alias("travel"),
        )
        .where("travel > 0")
        .join(routes, ["plaza", *ROUTE], "left_semi")
    )


def route_travel_time_percentiles(
    messages: DataFrame,
    plazas: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
    lane_limit: int = DEFAULT_LANE_LIMIT,
) -> DataFrame:
    """Median and 90th-percentile travel minutes per catalog route and hour of day.

    ``first_day`` and ``last_day`` (both included) bound the transit days.
    Percentiles are travel times that occur, without interpolation. They are
    exact: transits are counted per travel time before the shuffle, so a busy
    route needs a row for each of its travel times and not for each vehicle.
    """
    if first_day:
        messages = messages.where(F.col("d_data_c") >= F.lit(first_day).cast("date"))
    if last_day:
        messages = messages.where(F.col("d_data_c") <= F.lit(last_day).cast("date"))
    keys = ["plaza", *ROUTE, "hour"]
    hour = F.floor(F.pmod("t_hora_c", F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour")
    timed = timed_transits(messages, plazas, lane_limit).select("plaza", *ROUTE, hour, "travel")
    counts = timed.groupBy(*keys, "travel").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("total", F.sum("n").over(group)).withColumn("within", F.sum("n").over(group.orderBy("travel")))

    def reached_by(tenths: int):
        return F.min(F.when(F.col("within") * 10 >= F.col("total") * tenths, F.col("travel"))) / 60

    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n_transits"), reached_by(5).alias("p50_minutes"), reached_by(9).alias("p90_minutes")
    )


def vehicles_on_road(messages: DataFrame, plazas: DataFrame, lane_limit: int = DEFAULT_LANE_LIMIT) -> DataFrame:
    """Vehicles under way on each catalog route at every whole minute, where there are any.

    A vehicle is under way from its entry until just before its transit. Minutes
    before the first day with a transit are left out. Each trip adds one at
    its first whole minute and takes it away after its last; these changes are
    summed before the shuffle, so a running sum has at most one row for each
    minute of the calendar and a long trip costs no more than a short one.
    """
    trips = timed_transits(messages, plazas, lane_limit)
    exit_second = F.unix_date("d_data_c").cast("long") * SECONDS_PER_DAY + F.pmod("t_hora_c", F.lit(SECONDS_PER_DAY))
    spans = trips.select(
        "plaza", *ROUTE, F.ceil((exit_second - F.col("travel")) / 60).alias("first"), F.ceil(exit_second / 60).alias("end")
    ).where("first < end")
    ends = F.array(F.struct(F.col("first").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))
    changes = spans.select("plaza", *ROUTE, F.inline(ends)).groupBy("plaza", *ROUTE, "minute").agg(F.sum("change").alias("change"))
    route = Window.partitionBy("plaza", *ROUTE).orderBy("minute")
    levels = changes.select(
        "plaza", *ROUTE, "minute", F.sum("change").over(route).alias("vehicles"), F.lead("minute").over(route).alias("until")
    ).where("vehicles > 0")
    start = trips.select(F.min(F.unix_date("d_data_c")).cast("long").alias("day")).scalar() * 1440
    minutes = levels.select("plaza", *ROUTE, F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"), "vehicles")
    day = F.date_from_unix_date(F.floor(F.col("minute") / 1440).cast("int"))
    return minutes.where(F.col("minute") >= start).select(
        "plaza", *ROUTE, date_text(day).alias("d_date"), minute_hhmm(F.pmod("minute", F.lit(1440))).alias("t_time"), "vehicles"
    )
