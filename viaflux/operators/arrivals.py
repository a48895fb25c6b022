"""How lane messages arrive: their delays, and the numbers that never came."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions.temporal import date_text
from viaflux.sources.lane_messages import DEFAULT_LANE_LIMIT

DAY_SECONDS = 86_400


def delay_minutes() -> Column:
    """Whole minutes from a message's transit to its arrival, rounded down; negative if it came early."""
    received = F.col("ts_received")
    clock = F.hour(received) * 3600 + F.minute(received) * 60 + F.second(received)
    days = F.datediff(F.to_date(received), "d_data_c").cast("long")
    seconds = days * DAY_SECONDS + clock - F.pmod("t_hora_c", F.lit(DAY_SECONDS))
    return F.floor(seconds / 60).cast("long")


def late_arrival_profile(messages: DataFrame, lane_limit: int = DEFAULT_LANE_LIMIT) -> DataFrame:
    """Messages per station, transit day and delay, and the share of loadable ones that came by then.

    The live load's hold-back can be chosen from ``share_within``. Messages
    are counted per delay before the window, which therefore sees one row for
    each delay of a station and day, however many messages came.
    """
    loadable = (F.col("n_via_c") < lane_limit) & (F.col("n_avance_x") == 0)
    counted = messages.groupBy("n_estacion_c", "d_data_c", delay_minutes().alias("delay_minutes")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(loadable).alias("loadable")
    )
    station_day = Window.partitionBy("n_estacion_c", "d_data_c")
    known = F.when(F.col("delay_minutes").isNotNull(), F.col("loadable"))
    total = F.sum(known).over(station_day)
    within = F.sum(known).over(station_day.orderBy("delay_minutes"))
    return counted.select(
        F.col("n_estacion_c").alias("n_station"),
        date_text("d_data_c").alias("d_date"),
        "delay_minutes",
        "messages",
        "loadable",
        F.when(F.col("delay_minutes").isNotNull() & (total > 0), within / total).alias("share_within"),
    )


def missing_message_ranges(messages: DataFrame) -> DataFrame:
    """Unbroken ranges of message numbers that no row of a station, lane and day carries.

    Lanes number their messages from 1 each day. Numbers lost after the
    largest one received can't be seen.
    """
    lane_day = ["n_estacion_c", "n_via_c", "d_data_c"]
    received = messages.where(F.col("n_mensaxe_c") >= 1).select(*lane_day, "n_mensaxe_c").distinct()
    before = F.lag("n_mensaxe_c", 1, 0).over(Window.partitionBy(*lane_day).orderBy("n_mensaxe_c"))
    gaps = received.withColumn("before", before).where(F.col("n_mensaxe_c") - F.col("before") > 1)
    return gaps.select(
        F.col("n_estacion_c").alias("n_station"),
        F.col("n_via_c").alias("n_lane"),
        date_text("d_data_c").alias("d_date"),
        (F.col("before") + 1).alias("first_missing"),
        (F.col("n_mensaxe_c") - 1).alias("last_missing"),
        (F.col("n_mensaxe_c") - F.col("before") - 1).alias("n_missing"),
    )
