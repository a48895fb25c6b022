"""Per-minute route rollups of raw transits, and the operations on stored rollups.

A rollup row is (Source, Destination, Date, Time, AHT, Travel_Time): the
vehicles of one route in one minute and the fastest positive travel time in
seconds (0 when none is known). Count and minimum both merge, so every
rollup here is one partial-and-final hash aggregate with a single shuffle,
and a hot route or minute is combined map-side before it is shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions import minute_key
from viaflux.operators.joins import sized_broadcast
from viaflux.operators.transits import source_raw
from viaflux.schemas import AGGR_COLUMNS
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT, transit_condition
from viaflux.workspace import stored

KEYS = ["Date", "Time", "Source", "Destination"]


def _minute_keys(raw: DataFrame, keep=()) -> DataFrame:
    """Raw rows with their rollup key; rows without a date or time are left out."""
    keyed = raw.select(
        *keep,
        F.col("D_Date").alias("Date"),
        minute_key("T_Time").alias("Time"),
        F.col("N_Source").alias("Source"),
        F.col("N_Destination").alias("Destination"),
        "N_Message",
        "Travel_Time_Second",
    )
    return keyed.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())


def _with_route(rows: DataFrame) -> DataFrame:
    """Rows whose route is known at both ends."""
    return rows.where(F.col("Source").isNotNull() & F.col("Destination").isNotNull())


def _grouping_keys(raw: DataFrame, keep=()) -> DataFrame:
    """Raw rows with their rollup key; rows with any NULL key part are left out."""
    return _with_route(_minute_keys(raw, keep))


def vehicle_count():
    """AHT: rows carrying a message number; repeats count again."""
    return F.count("N_Message").alias("AHT")


def fastest_positive(col="Travel_Time_Second", alias="Travel_Time"):
    """Smallest positive travel time, 0 when the group has none."""
    c = F.col(col)
    return F.coalesce(F.min(F.when(c > 0, c)), F.lit(0)).cast("long").alias(alias)


def route_minute_count(raw: DataFrame) -> DataFrame:
    """Vehicles per route and minute, counting only rows with a message number."""
    counted = _grouping_keys(raw).groupBy(*KEYS).agg(vehicle_count())
    return counted.select("Source", "Destination", "Date", "Time", "AHT")


def route_minute_min_travel(raw: DataFrame) -> DataFrame:
    """Fastest positive travel time per route and minute; groups without one give no row."""
    positive = _grouping_keys(raw).where(F.col("Travel_Time_Second") > 0)
    fastest = positive.groupBy(*KEYS).agg(F.min("Travel_Time_Second").alias("Travel_Time"))
    return fastest.select("Source", "Destination", "Date", "Time", "Travel_Time")


def count_travel_join(counts: DataFrame, fastest: DataFrame) -> DataFrame:
    """Left-join minute counts to minute minima; no match gives integer 0.

    Both inputs leave their aggregates hash-partitioned on the four keys, so
    the join adds no exchange.
    """
    joined = counts.join(fastest, KEYS, "left")
    return joined.select(
        "Source",
        "Destination",
        "Date",
        "Time",
        "AHT",
        F.coalesce(F.col("Travel_Time"), F.lit(0)).cast("long").alias("Travel_Time"),
    )


def route_minute_rollup(raw: DataFrame) -> DataFrame:
    """Raw transits to the stored rollup shape in one conditional aggregate."""
    rolled = _grouping_keys(raw).groupBy(*KEYS).agg(vehicle_count(), fastest_positive())
    return rolled.select(*AGGR_COLUMNS)


def minute_buckets(raw: DataFrame) -> DataFrame:
    """Distinct non-empty (Date, Time) buckets; rows with NULL routes still open one."""
    keyed = raw.select(F.col("D_Date").alias("Date"), minute_key("T_Time").alias("Time"))
    return keyed.where(F.col("Date").isNotNull() & F.col("Time").isNotNull()).distinct()


def open_bucket_count(raw: DataFrame, threshold: int = 5) -> DataFrame:
    """How many distinct minute buckets are open across days, and whether that exceeds the threshold."""
    n = minute_buckets(raw).agg(F.count(F.lit(1)).alias("open_buckets"))
    return n.select(
        F.col("open_buckets").cast("long"),
        (F.col("open_buckets") > F.lit(threshold)).alias("ready"),
    )


def rank_buckets(buckets: DataFrame) -> DataFrame:
    """Rank distinct (Date, Time) buckets oldest first, as ``release_rank``; also ``n_buckets``.

    Two-level ranking keeps work spread out: a window per day ranks that
    day's minutes (at most 1,440 rows each), and a prefix sum over one
    summary row per day turns those into global ranks.
    """
    per_day = buckets.groupBy("Date").agg(F.count(F.lit(1)).alias("day_buckets"))
    by_day = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_day.select(
        "Date",
        (F.sum("day_buckets").over(by_day) - F.col("day_buckets")).alias("offset"),
        F.sum("day_buckets").over(Window.partitionBy()).alias("n_buckets"),
    )
    within = Window.partitionBy("Date").orderBy("Time")
    ranked = buckets.withColumn("day_rank", F.row_number().over(within))
    return ranked.join(offsets, "Date").select(
        "Date",
        "Time",
        (F.col("offset") + F.col("day_rank")).cast("long").alias("release_rank"),
        F.col("n_buckets").cast("long").alias("n_buckets"),
    )


def release_oldest_buckets(raw: DataFrame, hold_back: int = 5) -> DataFrame:
    """Rollups of every bucket except the ``hold_back`` newest, with their release rank.

    ``hold_back = 0`` releases everything. Buckets holding only NULL-route
    rows take a rank but give no rows. The raw rows are read once: buckets and
    rollups both come from a stored rollup that keeps NULL routes.
    """
    by_minute = stored(_minute_keys(raw).groupBy(*KEYS).agg(vehicle_count(), fastest_positive()), "minute-rollup")
    ranked = rank_buckets(by_minute.select("Date", "Time").distinct())
    released = ranked.where(F.col("release_rank") <= F.col("n_buckets") - F.lit(hold_back))
    out = _with_route(by_minute).join(released.select("Date", "Time", "release_rank"), ["Date", "Time"])
    return out.select("release_rank", *AGGR_COLUMNS)


def union_batches(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by column name: every row of both, duplicates kept."""
    return first.select(*AGGR_COLUMNS).unionByName(second.select(*AGGR_COLUMNS))


def rollup_history_as_aggr(minute_rollups: DataFrame) -> DataFrame:
    """The stored rollup history under the aggr table's column names."""
    return minute_rollups.select(
        F.col("n_source").alias("Source"),
        F.col("n_destination").alias("Destination"),
        F.col("d_date").alias("Date"),
        F.col("t_time").alias("Time"),
        F.col("aht").alias("AHT"),
        F.col("travel_time").alias("Travel_Time"),
    )


def compact_rollups(minute_rollups: DataFrame) -> DataFrame:
    """Merge repeated rows of one minute and route: summed count, fastest positive time.

    NULL ids form their own group, and minute text is compared verbatim.
    ``n_rows`` counts the rows merged.
    """
    keys = ["n_source", "n_destination", "d_date", "t_time"]
    merged = minute_rollups.groupBy(*keys).agg(
        F.sum("aht").cast("long").alias("aht"),
        fastest_positive("travel_time", "travel_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return merged.select(*keys, "aht", "travel_time", "n_rows")


def compact_aggr(aggr: DataFrame) -> DataFrame:
    """Merge published rollup rows of the same (Date, Time, route) into one."""
    merged = aggr.groupBy(*KEYS).agg(
        F.sum("AHT").cast("long").alias("AHT"),
        fastest_positive("Travel_Time", "Travel_Time"),
    )
    return merged.select(*AGGR_COLUMNS)


def cursor_high_water(transits: DataFrame) -> DataFrame:
    """Per transit day: the largest source index taken (the next exclusive cursor) and the row count."""
    return transits.groupBy("d_data_c").agg(
        F.max("indice").alias("next_cursor"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def station_minute_rollup(messages: DataFrame, stations: DataFrame, lane_limit=DEFAULT_LANE_LIMIT) -> DataFrame:
    """One minute rollup over the transits of all exit stations in the single column of ``stations``."""
    known = sized_broadcast(stations.toDF("n_estacion_c").distinct())
    transits = messages.join(known, "n_estacion_c", "left_semi").where(
        transit_condition(lane_limit=lane_limit, station_col=F.col("n_estacion_c"))
    )
    return route_minute_rollup(source_raw(transits))


def compare_rollups(stored_rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per day, the vehicles of two rollups and the number of keys in which they differ.

    Repeated rows of either side are merged first. A key differs when one side
    lacks it or has another count or travel time; one with a NULL id has no
    counterpart and always differs. The join takes over the partitioning of
    the aggregates.
    """
    sides = [
        compact_aggr(rows).select(*KEYS, F.col("AHT").alias(f"{side}_vehicles"), F.col("Travel_Time").alias(f"{side}_travel"))
        for side, rows in (("stored", stored_rows), ("source", fresh))
    ]
    same = (F.col("stored_vehicles") == F.col("source_vehicles")) & (F.col("stored_travel") == F.col("source_travel"))
    return sides[0].join(sides[1], KEYS, "full").groupBy("Date").agg(
        *[F.coalesce(F.sum(f"{side}_vehicles"), F.lit(0)).alias(f"{side}_vehicles") for side in ("stored", "source")],
        F.count_if(~F.coalesce(same, F.lit(False))).alias("differing_keys"),
        (F.count("source_travel") > 0).alias("in_source"),
    )


def plaza_minute_rollup(
    messages: DataFrame, plazas: DataFrame, lane_limit=DEFAULT_LANE_LIMIT
) -> DataFrame:
    """Per-minute route rollup of every plaza's exit station in one job.

    Source rows are matched to the plaza whose ``n_station`` is their exit
    station through a broadcast of the (size-checked) topology; stations of
    no plaza drop out. Routes outside the plaza's catalog are kept.
    """
    stations = sized_broadcast(
        plazas.select(F.col("name").alias("plaza"), F.col("n_station").alias("plaza_station"))
    )
    matched = messages.join(stations, F.col("n_estacion_c") == F.col("plaza_station")).where(
        transit_condition(lane_limit=lane_limit, station_col=F.col("plaza_station"))
    )
    raw = source_raw(matched, keep=("plaza",))
    rolled = _grouping_keys(raw, keep=("plaza",)).groupBy("plaza", *KEYS).agg(
        vehicle_count(), fastest_positive()
    )
    return rolled.select("plaza", *AGGR_COLUMNS)
