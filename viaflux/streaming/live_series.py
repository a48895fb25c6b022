"""Live toll view: the series of the days that new rollups touch, kept in a series table.

For every plaza (or the chosen ones) the view holds two series per day on
the 00:11-23:59 grid: the plaza's total vehicles per hour and its main
route's travel minutes, one row per (plaza, metric, d_date, t_time).

A refresh merges new rollup rows into stored per-minute statistics of those
members, day by day, and draws the touched days again from the statistics.
It never reads the rollups of earlier refreshes, and as sums and minima merge
in any order, the final table does not depend on how rows were split into
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.functions import is_iso_date
from viaflux.operators.joins import sized_broadcast
from viaflux.operators.series import dense_series, member_key, minute_maps, scope_minute_stats, usable_rollups
from viaflux.streaming.merged_days import MergedDays
from viaflux.workspace import overwrite_partitions, read_written

SERIES_SCHEMA = "plaza string, metric string, t_time string, value double, d_date string"
SERIES_COLUMNS = ["plaza", "metric", "d_date", "t_time", "value"]
STATS_SCHEMA = "plaza string, member string, minute_of_day int, aht long, travel_min long, travel_known long, d_date string"


def touched_days(rollups: DataFrame) -> list:
    """The distinct real ``yyyy-MM-dd`` days of a batch of rollup rows (one per calendar day)."""
    days = rollups.where(is_iso_date("d_date")).select("d_date").distinct()
    return sorted(r[0] for r in days.collect())


def shown_members(plazas: DataFrame) -> DataFrame:
    """What the view draws of each plaza: its whole volume and its main route's travel time."""
    null = F.lit(None).cast("long")
    total = F.struct(F.lit("total").alias("scope"), null.alias("n_source"), null.alias("n_destination"), F.lit("vehicles_per_hour").alias("metric"))
    main = F.struct(
        F.lit("route").alias("scope"),
        F.col("main_source").alias("n_source"),
        F.col("main_destination").alias("n_destination"),
        F.lit("travel_minutes").alias("metric"),
    )
    members = plazas.select(F.col("name").alias("plaza"), F.inline(F.array(total, main)))
    return members.withColumn("member", member_key())


def _merged(stats: DataFrame) -> DataFrame:
    return stats.groupBy("plaza", "member", "d_date", "minute_of_day").agg(
        F.sum("aht").alias("aht"), F.min("travel_min").alias("travel_min"), F.min("travel_known").alias("travel_known")
    )


class TollView:
    """The toll view of ``plazas`` below ``path``, a folder of its own.

    With ``ignore_unknown`` a minute's travel time is its fastest known one;
    otherwise a row without one (0) makes the minute unknown.
    """

    def __init__(self, spark: SparkSession, plazas: DataFrame, path: str, ignore_unknown: bool = False):
        self.plazas = plazas
        self.ignore_unknown = ignore_unknown
        self.series_path = f"{path}/series"
        self.stats = MergedDays(spark, f"{path}/stats", "d_date", STATS_SCHEMA, _merged)

    def refresh(self, rollups: DataFrame, version: int) -> None:
        """Merge the new rows in and overwrite the series of exactly the days they touch.

        ``version`` grows from refresh to refresh; repeating one changes nothing.
        """
        days = touched_days(rollups)
        if not days:
            return
        members = shown_members(self.plazas)
        stats = scope_minute_stats(usable_rollups(rollups, self.plazas), ("total", "route"))
        shown = stats.join(sized_broadcast(members.select("plaza", "member")), ["plaza", "member"], "left_semi")
        columns = ["plaza", "member", "d_date", "minute_of_day", "aht", "travel_min", "travel_known"]
        merged = self.stats.merge_in(shown.select(*columns), days, version)
        frames = members.withColumn("d_date", F.explode(F.array(*[F.lit(day) for day in days])))
        series = dense_series(frames, minute_maps(merged), self.ignore_unknown)
        value = F.when(F.col("metric") == "vehicles_per_hour", F.col("vehicles_per_hour")).otherwise(F.col("travel_minutes"))
        overwrite_partitions(series.select("plaza", "metric", "t_time", value.alias("value"), "d_date"), self.series_path, "d_date")

    def series(self) -> DataFrame:
        """The series table as it is now."""
        return read_written(self.stats.spark, self.series_path, SERIES_SCHEMA).select(*SERIES_COLUMNS)
