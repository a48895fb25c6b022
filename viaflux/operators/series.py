"""Gap-filled rolling series over the stored minute rollups.

A series belongs to one *member* of a plaza - the whole plaza (scope
``total``), one source, one destination or one catalog route - and one day.
It has a value for every minute of the grid 00:11 to 23:59 (1,429 points):

* vehicles per hour: the trailing ten-minute mean count times sixty,
  i.e. 6 x the sum of the last ten minutes, from 00:20 on;
* travel minutes: the trailing five-minute minimum of the forward-filled
  latest known (positive) travel time, divided by 60, from 00:15 on once
  five filled values exist.

How it runs. Usable rollup rows are tagged with their plaza through a
broadcast join to the route catalog, expanded once into every requested
scope and partially aggregated per (member, day, minute). Each (member,
day) then becomes one row holding a map minute -> stats (at most 1,429
entries). Frames - one row per series to draw - are joined to those maps on
exactly the keys the rolling windows partition by, so the dense grid is
generated after the last shuffle and never moves between executors. Days
without data still yield full series (0 rate after warm-up, NULL travel).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions import date_text, hhmm_minute, is_hhmm, is_iso_date, minute_hhmm
from viaflux.operators.joins import sized_broadcast
from viaflux.sources.topology import (
    catalog_routes,
    plaza_destinations,
    plaza_sources,
)

# Series grid and rolling frames.
FIRST_MINUTE = 11  # 00:11
LAST_MINUTE = 1439  # 23:59
RATE_FRAME = 10  # minutes in the vehicles-per-hour mean
TRAVEL_FRAME = 5  # minutes in the travel-time minimum
SERIES_START = "00:10"  # rows at or before this minute never feed a series

SCOPES = ("total", "source", "destination", "route")
MEMBER_COLUMNS = ["plaza", "scope", "n_source", "n_destination"]
# Members are joined and partitioned on a non-NULL key: ``member`` is
# "scope|source|destination" with absent ids left empty.
FRAME_KEYS = ["plaza", "member", "d_date"]


def member_key(scope="scope", source="n_source", destination="n_destination") -> Column:
    """Non-NULL text key of a member within its plaza."""
    def part(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return F.concat_ws("|", F.col(scope), part(source), part(destination))


def usable_rollups(
    minute_rollups: DataFrame, plazas: DataFrame, station_plaza_column: str = None
) -> DataFrame:
    """Stored rollup rows that feed the series, tagged with their plaza.

    Keeps rows whose day is a real ``yyyy-MM-dd`` date, whose minute is
    exactly ``HH:mm`` after 00:10, and whose route is in a plaza's catalog.
    Repeats are kept. The minute comparison reaches the Parquet scan; the
    catalog is broadcast after a size check. When the rollups already name
    the plaza whose station counted them (``station_plaza_column``), a row
    only feeds that plaza.
    """
    rows = minute_rollups.where(
        (F.col("t_time") > F.lit(SERIES_START)) & is_hhmm("t_time") & is_iso_date("d_date")
    )
    routes = sized_broadcast(catalog_routes(plazas))
    keys = ["n_source", "n_destination"]
    if station_plaza_column is not None:
        rows = rows.withColumnRenamed(station_plaza_column, "plaza")
        keys = keys + ["plaza"]
    tagged = rows.join(routes, keys)
    return tagged.select(
        "plaza",
        "n_source",
        "n_destination",
        "d_date",
        "t_time",
        "aht",
        "travel_time",
        hhmm_minute("t_time").alias("minute_of_day"),
    )


def _scope_struct(scope: str) -> Column:
    src = F.col("n_source") if scope in ("source", "route") else F.lit(None).cast("long")
    dst = F.col("n_destination") if scope in ("destination", "route") else F.lit(None).cast("long")
    return F.struct(
        F.lit(scope).alias("scope"), src.alias("n_source"), dst.alias("n_destination")
    )


def scope_minute_stats(usable: DataFrame, scopes=SCOPES) -> DataFrame:
    """Per member, day and minute: summed count, smallest travel time (zeros
    included) and smallest positive travel time.

    All scopes come from one pass: each usable row is expanded into one row
    per scope, then partially aggregated before the shuffle.
    """
    expanded = usable.select(
        "plaza",
        "d_date",
        "minute_of_day",
        "aht",
        "travel_time",
        F.inline(F.array(*[_scope_struct(s) for s in scopes])),
    )
    keyed = expanded.withColumn("member", member_key())
    return keyed.groupBy(*FRAME_KEYS, "scope", "n_source", "n_destination", "minute_of_day").agg(
        F.sum("aht").cast("long").alias("aht"),
        F.min("travel_time").alias("travel_min"),
        F.min(F.when(F.col("travel_time") > 0, F.col("travel_time"))).alias("travel_known"),
    )


def minute_maps(stats: DataFrame) -> DataFrame:
    """One row per (member, day) with a map minute -> (aht, travel_min, travel_known)."""
    entry = F.struct(
        "minute_of_day", F.struct("aht", "travel_min", "travel_known").alias("v")
    )
    return stats.groupBy(*FRAME_KEYS).agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_minute")
    )


def scope_members(plazas: DataFrame, scopes=SCOPES) -> DataFrame:
    """Every member of every plaza at the requested scopes."""
    parts = []
    null = F.lit(None).cast("long")
    if "total" in scopes:
        parts.append(
            plazas.select(
                F.col("name").alias("plaza"),
                F.lit("total").alias("scope"),
                null.alias("n_source"),
                null.alias("n_destination"),
            )
        )
    if "source" in scopes:
        parts.append(
            plaza_sources(plazas).select(
                "plaza", F.lit("source").alias("scope"), "n_source", null.alias("n_destination")
            )
        )
    if "destination" in scopes:
        parts.append(
            plaza_destinations(plazas).select(
                "plaza", F.lit("destination").alias("scope"), null.alias("n_source"), "n_destination"
            )
        )
    if "route" in scopes:
        parts.append(
            catalog_routes(plazas).select(
                "plaza", F.lit("route").alias("scope"), "n_source", "n_destination"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("member", member_key())


def day_range(usable: DataFrame, days_before: int = 0):
    """First and last series day as DATE scalar subqueries over the usable rows.

    ``days_before`` widens the range backwards (e.g. 14 for two earlier weeks).
    """
    lo = usable.select(F.min(F.to_date("d_date")).alias("lo")).scalar()
    hi = usable.select(F.max(F.to_date("d_date")).alias("hi")).scalar()
    return F.date_sub(lo, days_before), hi


def range_frames(members: DataFrame, usable: DataFrame, days_before: int = 0) -> DataFrame:
    """Every member x every day from the first to the last usable day."""
    lo, hi = day_range(usable, days_before)
    days = members.select("*", F.explode(F.sequence(lo, hi)).alias("day"))
    return days.select(*members.columns, date_text("day").alias("d_date"))


def dense_series(
    frames: DataFrame,
    maps: DataFrame,
    ignore_unknown: bool = False,
    extra_keys=(),
) -> DataFrame:
    """Full 1,429-minute series for every frame.

    ``frames`` holds ``plaza, member, scope, n_source, n_destination,
    d_date`` plus any extra columns; ``extra_keys`` names the extra columns that tell two
    frames of the same member and day apart. Adds ``minute_of_day``,
    ``t_time``, ``aht`` (0 when no rows), ``travel_time`` (forward-filled
    known value), ``vehicles_per_hour`` and ``travel_minutes``.

    By default a minute's travel time is the smallest stored value with
    zeros included, and a zero makes the minute unknown; with
    ``ignore_unknown`` zeros are removed before the minimum.
    """
    carried = [c for c in frames.columns]
    joined = frames.join(maps, FRAME_KEYS, "left")
    grid = joined.select(
        *carried,
        F.explode(F.sequence(F.lit(FIRST_MINUTE), F.lit(LAST_MINUTE))).alias("minute_of_day"),
        "by_minute",
    )
    stats = F.try_element_at(F.col("by_minute"), F.col("minute_of_day"))
    known = stats["travel_known"] if ignore_unknown else stats["travel_min"]
    cells = grid.select(
        *carried,
        "minute_of_day",
        F.coalesce(stats["aht"], F.lit(0)).cast("long").alias("aht"),
        F.when(known > 0, known).alias("known_travel"),
    )
    order = Window.partitionBy(*FRAME_KEYS, *extra_keys).orderBy("minute_of_day")
    rate_w = order.rowsBetween(-(RATE_FRAME - 1), Window.currentRow)
    fill_w = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = cells.withColumn(
        "travel_time", F.last("known_travel", ignorenulls=True).over(fill_w)
    )
    travel_w = order.rowsBetween(-(TRAVEL_FRAME - 1), Window.currentRow)
    out = filled.select(
        *carried,
        "minute_of_day",
        minute_hhmm("minute_of_day").alias("t_time"),
        "aht",
        "travel_time",
        F.when(
            F.col("minute_of_day") >= FIRST_MINUTE + RATE_FRAME - 1,
            F.sum("aht").over(rate_w).cast("double") * (60.0 / RATE_FRAME),
        ).alias("vehicles_per_hour"),
        F.when(
            (F.col("minute_of_day") >= FIRST_MINUTE + TRAVEL_FRAME - 1)
            & (F.count("travel_time").over(travel_w) == TRAVEL_FRAME),
            F.min("travel_time").over(travel_w).cast("double") / 60.0,
        ).alias("travel_minutes"),
    )
    return out


def series_over_range(
    minute_rollups: DataFrame,
    plazas: DataFrame,
    scopes=SCOPES,
    ignore_unknown: bool = False,
    days_before: int = 0,
    station_plaza_column: str = None,
    days_of: DataFrame = None,
) -> DataFrame:
    """Dense series of every member at ``scopes`` for every day of the data's range.

    The range is that of the usable rows, or of the ``d_date`` values of ``days_of``.
    """
    usable = usable_rollups(minute_rollups, plazas, station_plaza_column)
    maps = minute_maps(scope_minute_stats(usable, scopes))
    frames = range_frames(scope_members(plazas, scopes), usable if days_of is None else days_of, days_before)
    return dense_series(frames, maps, ignore_unknown)


def scope_minute_volume(usable: DataFrame) -> DataFrame:
    """Summed vehicles per minute at the four scopes; only minutes with rows appear."""
    stats = scope_minute_stats(usable, SCOPES)
    return stats.select(
        *MEMBER_COLUMNS, "d_date", minute_hhmm("minute_of_day").alias("t_time"), "aht"
    )


def scope_minute_min_travel(usable: DataFrame) -> DataFrame:
    """Smallest stored travel time per minute, zeros included, per source, destination and route."""
    stats = scope_minute_stats(usable, ("source", "destination", "route"))
    return stats.select(
        *MEMBER_COLUMNS,
        "d_date",
        minute_hhmm("minute_of_day").alias("t_time"),
        F.col("travel_min").alias("travel_time"),
    )


def scope_filter(minute_rollups: DataFrame, source=None, destination=None) -> DataFrame:
    """Rollup rows of one source, one destination or one route; ``None`` matches anything."""
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("n_source") == F.lit(source))
    if destination is not None:
        cond = cond & (F.col("n_destination") == F.lit(destination))
    return minute_rollups.where(cond)


def route_semi_join(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """Rollup rows whose route is in some plaza's catalog, unchanged and never multiplied."""
    routes = sized_broadcast(catalog_routes(plazas).select("n_source", "n_destination"))
    return minute_rollups.join(routes, ["n_source", "n_destination"], "left_semi")
