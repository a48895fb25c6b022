"""Count-based hold-back of minute buckets, as a declarative release rule.

The live load keeps transits in open minute buckets keyed by (Date, Time).
After each poll, while more than ``hold_back`` buckets are open, the oldest
is closed and its per-route rollup published. A row for a minute that was
already published opens a new bucket for it. Nothing is ever dropped.

Because the open buckets after a poll are always the ``hold_back`` newest
minutes seen so far, the release poll of every row follows from arrival
order alone:

* ``first_poll(m)`` is the first poll in which minute ``m`` appears;
* ``R(m)``, the poll from which ``m`` is no longer among the newest, is the
  ``hold_back``-th smallest ``first_poll`` among minutes newer than ``m``
  (none when fewer than ``hold_back`` newer minutes exist);
* a row of poll ``p`` for minute ``m`` is published at ``max(p, R(m))``.

``R`` is a suffix "k smallest" over minutes in time order. It is computed
with windows at three levels - minutes within an hour, hours within a day,
days across the span - merging bounded arrays of at most ``hold_back``
values, so the work is proportional to the number of distinct minutes and
no window holds more than one day's 24 hours or one hour's 60 minutes. The
top level has one row per calendar day.

Transits are first added up per poll, minute and route, so a busy minute is a
few rows when it meets its release poll. The same function serves a whole
stream at once (no carried state) and one micro-batch of a running stream
(carrying the partial rollups of the minutes that the previous batch left
open), so stream and batch agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions import minute_key

HOLD_BACK = 5
KEY = ["Date", "Time"]
ROUTE = ["Source", "Destination"]
# Poll number given to state carried in from earlier batches: before any poll.
CARRIED_POLL = -1


def poll_number(poll_start: Column) -> Column:
    """Whole minutes since the epoch of a poll's start (a TIMESTAMP_NTZ)."""
    return F.floor(F.unix_micros(poll_start.cast("timestamp")) / F.lit(60_000_000)).cast("long")


def _bottom(values: Column, k: int) -> Column:
    """The k smallest values of an array, ascending."""
    return F.slice(F.array_sort(values), 1, k)


def _after(order_desc: list, partition: list) -> Window:
    """Frame of every row strictly after the current one in ascending order."""
    return Window.partitionBy(*partition).orderBy(*order_desc).rowsBetween(
        Window.unboundedPreceding, -1
    )


def release_polls(first_polls: DataFrame, hold_back: int = HOLD_BACK) -> DataFrame:
    """For each minute (Date, Time, first_poll): ``release_from``, the first poll at
    which the minute is no longer among the ``hold_back`` newest, or NULL.

    ``first_polls`` has one row per distinct minute. Minutes order by Date then
    Time as text; the hour level groups on the first two characters of Time,
    which preserves that order.
    """
    k = hold_back
    keyed = first_polls.select("Date", "Time", F.substring("Time", 1, 2).alias("hour"), "first_poll")
    desc_time = [F.col("Time").desc()]
    in_hour = keyed.select(
        "*",
        _bottom(F.collect_list("first_poll").over(_after(desc_time, ["Date", "hour"])), k).alias("later_in_hour"),
    )
    hours = keyed.groupBy("Date", "hour").agg(_bottom(F.collect_list("first_poll"), k).alias("hour_low"))
    hours = hours.select(
        "Date",
        "hour",
        _bottom(
            F.flatten(F.collect_list("hour_low").over(_after([F.col("hour").desc()], ["Date"]))), k
        ).alias("later_hours"),
    )
    days = keyed.groupBy("Date").agg(_bottom(F.collect_list("first_poll"), k).alias("day_low"))
    # One row per calendar day: this window spans the whole (small) day table.
    days = days.select(
        "Date",
        _bottom(F.flatten(F.collect_list("day_low").over(_after([F.col("Date").desc()], []))), k).alias(
            "later_days"
        ),
    )
    merged = in_hour.join(hours, ["Date", "hour"]).join(days, "Date")
    lows = _bottom(F.concat("later_in_hour", "later_hours", "later_days"), k)
    return merged.select(
        "Date",
        "Time",
        F.when(F.size(lows) >= k, F.element_at(lows, k)).alias("release_from"),
    )


def _partial_rollup() -> list[Column]:
    """Vehicles and fastest travel time of rows that are partial rollups themselves."""
    return [F.sum("n").cast("long").alias("n"), F.min("t").cast("long").alias("t")]


def poll_rollups(raw_with_poll: DataFrame) -> DataFrame:
    """Raw rows (with ``poll``) added up per poll, minute and route.

    Rows with a NULL date or time join no bucket and are dropped here; rows
    with a NULL route still open their minute. ``n`` counts rows with a
    message number, ``t`` is the smallest positive travel time.
    """
    t = F.col("Travel_Time_Second")
    rows = raw_with_poll.select(
        "poll",
        F.col("D_Date").alias("Date"),
        minute_key("T_Time").alias("Time"),
        F.col("N_Source").alias("Source"),
        F.col("N_Destination").alias("Destination"),
        F.when(F.col("N_Message").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("n"),
        F.when(t > 0, t).alias("t"),
    )
    known = rows.where(F.col("Date").isNotNull() & F.col("Time").isNotNull())
    return known.groupBy("poll", *KEY, *ROUTE).agg(*_partial_rollup())


def hold_back_step(
    rows: DataFrame, still_open: DataFrame | None = None, hold_back: int = HOLD_BACK
) -> tuple[DataFrame, DataFrame]:
    """Apply the hold-back to the polls in ``rows``, after the carried state.

    ``rows``: (poll, Date, Time, Source, Destination, n, t) from ``poll_rollups``.
    ``still_open``: the same without poll, as the previous step returned it.

    Returns ``(released, still_open)``: ``released`` has one row per published
    (release poll, minute, route) with ``release_poll``, AHT and Travel_Time;
    ``still_open`` holds the buckets open after the last poll, NULL routes included.
    """
    if still_open is not None:
        rows = rows.unionByName(still_open.withColumn("poll", F.lit(CARRIED_POLL).cast("long")))
    release = release_polls(rows.groupBy(*KEY).agg(F.min("poll").alias("first_poll")), hold_back)
    timed = rows.join(release, KEY).withColumn(
        "release_poll", F.when(F.col("release_from").isNotNull(), F.greatest("poll", "release_from"))
    )
    published = timed.where("release_poll is not null and Source is not null and Destination is not null")
    released = published.groupBy("release_poll", *KEY, *ROUTE).agg(
        F.sum("n").cast("long").alias("AHT"), F.coalesce(F.min("t"), F.lit(0)).cast("long").alias("Travel_Time")
    )
    return released, timed.where("release_poll is null").groupBy(*KEY, *ROUTE).agg(*_partial_rollup())


def flush(still_open: DataFrame) -> DataFrame:
    """Publish every open bucket: one row per (minute, route)."""
    return still_open.where("Source is not null and Destination is not null").select(
        *ROUTE,
        *KEY,
        F.col("n").alias("AHT"),
        F.coalesce(F.col("t"), F.lit(0)).cast("long").alias("Travel_Time"),
    )
