"""Stretches of a day in which a route was unusually slow or empty."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions import minute_hhmm
from viaflux.operators.series import series_over_range

ROUTE = ["plaza", "n_source", "n_destination"]
WEEK = 7


def route_days(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """One row per catalog route and day, its minutes in an array: vehicles per hour and travel seconds.

    Every day of the data's range has a row for every route. The series is
    partitioned by route and day, so gathering it shuffles nothing.
    """
    minute = F.struct(
        "minute_of_day", F.col("vehicles_per_hour").alias("rate"), F.round(F.col("travel_minutes") * 60).cast("long").alias("travel")
    )
    series = series_over_range(minute_rollups, plazas, ("route",))
    return series.groupBy(*ROUTE, "member", "d_date").agg(F.array_sort(F.collect_list(minute)).alias("now"))


def traffic_incidents(
    minute_rollups: DataFrame, plazas: DataFrame, slow_factor: float = 1.5, quiet_factor: float = 0.5
) -> DataFrame:
    """Unbroken runs of minutes in which a route was slow or quiet beside the two weeks before.

    A minute is slow when its travel time is more than ``slow_factor`` times
    that of the same minute both one and two weeks earlier, and quiet when its
    vehicles per hour are less than ``quiet_factor`` times those. A minute
    without one of the three values is neither. ``extreme`` is the largest
    travel minutes of a slow run and the smallest rate of a quiet one.

    Whole days meet the days before them, one row each, and only marked
    minutes are shuffled again to be put together into runs.
    """
    by_day = Window.partitionBy(*ROUTE).orderBy("d_date")
    weeks = route_days(minute_rollups, plazas).select(
        *ROUTE, "d_date", "now", *[F.lag("now", n * WEEK).over(by_day).alias(f"before_{n}") for n in (1, 2)]
    )
    minutes = weeks.where("before_2 is not null").select(
        *ROUTE, "d_date", F.explode(F.arrays_zip("now", "before_1", "before_2")).alias("m")
    )
    now, before = F.col("m.now"), [F.col("m.before_1"), F.col("m.before_2")]
    slow = (now["travel"] > slow_factor * before[0]["travel"]) & (now["travel"] > slow_factor * before[1]["travel"])
    quiet = (now["rate"] < quiet_factor * before[0]["rate"]) & (now["rate"] < quiet_factor * before[1]["rate"])
    kinds = [
        F.when(slow, F.struct(F.lit("slow").alias("kind"), (now["travel"] / 60).alias("value"))),
        F.when(quiet, F.struct(F.lit("quiet").alias("kind"), now["rate"].alias("value"))),
    ]
    marked = minutes.select(
        *ROUTE, "d_date", now["minute_of_day"].alias("minute"), F.inline(F.filter(F.array(*kinds), lambda kind: kind.isNotNull()))
    )
    # Minutes of one run are as far apart as their places among the marked ones.
    place = F.row_number().over(Window.partitionBy(*ROUTE, "d_date", "kind").orderBy("minute"))
    runs = marked.withColumn("run", F.col("minute") - place).groupBy(*ROUTE, "d_date", "kind", "run").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.min("value").alias("least"), F.max("value").alias("most")
    )
    return runs.select(
        *ROUTE,
        "d_date",
        "kind",
        minute_hhmm("first").alias("start_time"),
        minute_hhmm("last").alias("end_time"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("minutes"),
        F.when(F.col("kind") == "slow", F.col("most")).otherwise(F.col("least")).alias("extreme"),
    )
