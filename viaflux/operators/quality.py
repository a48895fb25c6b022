"""Data-quality and distribution reports over transits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.functions.temporal import SECONDS_PER_DAY, date_text
from viaflux.operators.transits import source_travel_column
from viaflux.schemas import SOURCE_TRANSIT_COLUMNS
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT, DEFAULT_STATION, transit_filter

# Relative rank accuracy of the approximate median: with 10,000 the rank is
# off by at most n / 10,000, well inside 1% of the group.
MEDIAN_ACCURACY = 10_000


def transit_quality_audit(messages: DataFrame, station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT) -> DataFrame:
    """Per day: transits, travel-time outcomes by sign, missing routes and message
    numbers, and transits repeated in all that raw stores of them (NULLs equal).

    Identical transits are first counted per distinct one (partially aggregated
    before the shuffle, so a flood of one repeated row stays cheap); the
    per-day counts then come from those groups. They are told apart by the
    source's own numbers and dates, which are shorter than their stored texts.
    """
    clocks = ("t_hora_c", "t_obu_time")
    columns = [F.pmod(c, F.lit(SECONDS_PER_DAY)).alias(c) if c in clocks else F.col(c) for c in SOURCE_TRANSIT_COLUMNS]
    transits = transit_filter(messages, station, lane_limit).select(*columns)
    per_row = transits.groupBy(*SOURCE_TRANSIT_COLUMNS).agg(F.count(F.lit(1)).alias("n")).select("*", source_travel_column().alias("travel"))
    t = F.col("travel")
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    per_day = per_row.groupBy("d_data_c").agg(
        F.sum(n).cast("long").alias("transits"),
        rows_where(t > 0).alias("positive_travel"),
        rows_where(t == 0).alias("zero_travel"),
        rows_where(t < 0).alias("negative_travel"),
        rows_where(F.col("n_orixen_x").isNull() | F.col("n_destino_x").isNull()).alias("null_route"),
        rows_where(F.col("n_mensaxe_c").isNull()).alias("null_message"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )
    return per_day.select(date_text("d_data_c").alias("D_Date"), *per_day.columns[1:])


def route_daily_median_travel(raw: DataFrame) -> DataFrame:
    """Approximate median positive travel time per route and day, with the exact
    count, minimum and maximum.

    The median is a mergeable quantile sketch, so a hot route is summarised
    map-side instead of being gathered in one task.
    """
    t = F.col("Travel_Time_Second")
    keys = ["D_Date", "N_Source", "N_Destination"]
    positive = raw.where((t > 0) & F.col("N_Source").isNotNull() & F.col("N_Destination").isNotNull() & F.col("D_Date").isNotNull())
    return positive.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_positive"),
        F.percentile_approx(t, 0.5, MEDIAN_ACCURACY).cast("long").alias("median_travel"),
        F.min(t).alias("min_travel"),
        F.max(t).alias("max_travel"),
    )
