"""Dashboard panels: a place's series for a day beside the same weekday one
and two weeks earlier.

* toll panel: the plaza's total vehicles per hour and its main route's
  travel minutes;
* source panel: vehicles per hour and travel minutes out of one source;
* destination panel: vehicles per hour into one destination.

Panels return data, one row per (element, anchor day, metric, weeks back,
minute), never charts. No difference or ratio between weeks is computed.
The earlier weeks are found by calendar (anchor - 7k days), so a missing
day is never replaced by the previous day present.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.functions import date_text, is_iso_date
from viaflux.operators.joins import sized_broadcast
from viaflux.operators.series import (
    FRAME_KEYS,
    SCOPES,
    day_range,
    dense_series,
    member_key,
    minute_maps,
    range_frames,
    scope_minute_stats,
    usable_rollups,
)
from viaflux.sources.topology import plaza_destinations, plaza_sources

WEEKS_BACK = 3  # the anchor day and the two earlier weeks

PANEL_COLUMNS = [
    "element",
    "title",
    "metric",
    "anchor_date",
    "weeks_back",
    "d_date",
    "t_time",
    "value",
]


def _outputs(*pairs):
    return F.array(
        *[F.struct(F.lit(m).alias("metric"), t.alias("title")) for m, t in pairs]
    )


def panel_elements(plazas: DataFrame, kinds=("toll", "source", "destination")) -> DataFrame:
    """Every clickable element with the series it shows.

    Columns: element, kind, plaza, scope, n_source, n_destination, member and
    ``outputs`` (an array of (metric, title)). A toll shows two members: the
    whole plaza and its main route.
    """
    null = F.lit(None).cast("long")
    parts = []
    if "toll" in kinds:
        parts.append(
            plazas.select(
                F.col("name").alias("element"),
                F.lit("toll").alias("kind"),
                F.col("name").alias("plaza"),
                F.lit("total").alias("scope"),
                null.alias("n_source"),
                null.alias("n_destination"),
                _outputs(("vehicles_per_hour", F.lit("TOLL AHT"))).alias("outputs"),
            )
        )
        main_title = F.concat(
            F.lit("Time from "),
            F.col("main_source").cast("string"),
            F.lit(" to "),
            F.col("main_destination").cast("string"),
        )
        parts.append(
            plazas.select(
                F.col("name").alias("element"),
                F.lit("toll").alias("kind"),
                F.col("name").alias("plaza"),
                F.lit("route").alias("scope"),
                F.col("main_source").alias("n_source"),
                F.col("main_destination").alias("n_destination"),
                _outputs(("travel_minutes", main_title)).alias("outputs"),
            )
        )
    if "source" in kinds:
        sid = F.col("n_source").cast("string")
        parts.append(
            plaza_sources(plazas).select(
                F.col("source_name").alias("element"),
                F.lit("source").alias("kind"),
                "plaza",
                F.lit("source").alias("scope"),
                "n_source",
                null.alias("n_destination"),
                _outputs(
                    ("vehicles_per_hour", F.concat(F.lit("AHT from "), sid)),
                    ("travel_minutes", F.concat(F.lit("Time from "), sid)),
                ).alias("outputs"),
            )
        )
    if "destination" in kinds:
        did = F.col("n_destination").cast("string")
        parts.append(
            plaza_destinations(plazas).select(
                F.col("destination_name").alias("element"),
                F.lit("destination").alias("kind"),
                "plaza",
                F.lit("destination").alias("scope"),
                null.alias("n_source"),
                "n_destination",
                _outputs(("vehicles_per_hour", F.concat(F.lit("AHT  to "), did))).alias("outputs"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("member", member_key())


def _emit(series: DataFrame, extra=()) -> DataFrame:
    """One row per requested metric of each series row."""
    per_metric = series.select("*", F.explode("outputs").alias("o"))
    value = F.when(F.col("o.metric") == "vehicles_per_hour", F.col("vehicles_per_hour")).otherwise(
        F.col("travel_minutes")
    )
    return per_metric.select(
        *extra,
        "element",
        F.col("o.title").alias("title"),
        F.col("o.metric").alias("metric"),
        "anchor_date",
        F.col("weeks_back").cast("int").alias("weeks_back"),
        "d_date",
        "t_time",
        value.alias("value"),
    )


def panels_over_range(minute_rollups: DataFrame, plazas: DataFrame, kinds, only_scopes=None) -> DataFrame:
    """Panels of every element of the given kinds for every anchor day of the data's range.

    ``only_scopes`` keeps just the series of those scopes (e.g. a toll's
    total without its main route). Each member's series is computed once for every day from two weeks
    before the first day to the last; each series row is then shown under
    the anchors A = day + 7k (k = 0, 1, 2) that fall in the range. That is a
    row expansion, not a join, so the dense series is never shuffled again.
    """
    elements = panel_elements(plazas, kinds)
    usable = usable_rollups(minute_rollups, plazas)
    needed = {"toll": ("total", "route"), "source": ("source",), "destination": ("destination",)}
    scopes = [s for s in SCOPES if any(s in needed[k] for k in kinds)]
    if only_scopes is not None:
        scopes = [s for s in scopes if s in only_scopes]
        elements = elements.where(F.col("scope").isin(list(scopes)))
    maps = minute_maps(scope_minute_stats(usable, scopes))
    members = elements.select("plaza", "member", "scope", "n_source", "n_destination").distinct()
    frames = range_frames(members, usable, days_before=7 * (WEEKS_BACK - 1))
    series = dense_series(frames, maps)
    shown = series.join(
        sized_broadcast(elements.select("plaza", "member", "element", "outputs")),
        ["plaza", "member"],
    )
    lo, hi = day_range(usable)
    day = F.to_date("d_date")
    anchored = shown.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BACK - 1))).alias("weeks_back")
    )
    anchor = F.date_add(day, F.col("weeks_back") * 7)
    in_range = anchored.where((anchor >= lo) & (anchor <= hi))
    return _emit(in_range.withColumn("anchor_date", date_text(anchor)))


def toll_panel(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """Every plaza's total rate and main-route travel minutes, for every anchor day."""
    return panels_over_range(minute_rollups, plazas, ("toll",))


def source_panel(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """Every source's rate and travel minutes, for every anchor day."""
    return panels_over_range(minute_rollups, plazas, ("source",))


def destination_panel(minute_rollups: DataFrame, plazas: DataFrame) -> DataFrame:
    """Every destination's rate, for every anchor day."""
    return panels_over_range(minute_rollups, plazas, ("destination",))


def resolve_names(plazas: DataFrame) -> DataFrame:
    """Name -> kind: plazas first, then sources, then destinations. Names compare exactly."""
    kinds = (
        plazas.select(F.col("name").alias("place_name"), F.lit("toll").alias("kind"), F.lit(1).alias("rank"))
        .unionByName(
            plaza_sources(plazas).select(
                F.col("source_name").alias("place_name"), F.lit("source").alias("kind"), F.lit(2).alias("rank")
            )
        )
        .unionByName(
            plaza_destinations(plazas).select(
                F.col("destination_name").alias("place_name"),
                F.lit("destination").alias("kind"),
                F.lit(3).alias("rank"),
            )
        )
    )
    first = Window.partitionBy("place_name").orderBy("rank")
    return (
        kinds.where(F.col("place_name").isNotNull())
        .withColumn("n", F.row_number().over(first))
        .where(F.col("n") == 1)
        .select("place_name", "kind")
    )


def panel_by_name(
    requests: DataFrame, minute_rollups: DataFrame, plazas: DataFrame
) -> DataFrame:
    """Each distinct (place name, anchor day) request resolved to its panel.

    Unknown or NULL names and anchors that are not real ``yyyy-MM-dd``
    dates give no rows; case or spacing variants of a name are unknown.
    Any anchor is served, also outside the data's range.
    """
    wanted = (
        requests.where(F.col("place_name").isNotNull() & is_iso_date("anchor_date"))
        .select("place_name", "anchor_date")
        .distinct()
    )
    names = sized_broadcast(resolve_names(plazas))
    elements = sized_broadcast(panel_elements(plazas))
    resolved = wanted.join(names, "place_name").join(
        elements, (F.col("place_name") == F.col("element")) & (names["kind"] == elements["kind"])
    ).drop(elements["kind"])
    frames = resolved.select(
        "place_name",
        "kind",
        "anchor_date",
        "element",
        "outputs",
        "plaza",
        "member",
        "scope",
        "n_source",
        "n_destination",
        F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BACK - 1))).alias("weeks_back"),
    ).withColumn("d_date", date_text(F.date_sub(F.to_date("anchor_date"), F.col("weeks_back") * 7)))
    usable = usable_rollups(minute_rollups, plazas)
    stats = scope_minute_stats(usable, ("total", "route", "source", "destination"))
    needed_days = frames.select("d_date").distinct()
    maps = minute_maps(stats.join(needed_days, "d_date", "left_semi"))
    # Each (member, day) series is computed once, however many requests show it.
    member_days = frames.select("plaza", "member", "scope", "n_source", "n_destination", "d_date").distinct()
    series = dense_series(member_days, maps)
    shown_by = frames.select(
        "plaza", "member", "d_date", "place_name", "kind", "anchor_date", "element", "outputs", "weeks_back"
    )
    shown = series.join(sized_broadcast(shown_by), ["plaza", "member", "d_date"])
    out = _emit(shown, extra=("place_name", "kind"))
    return out.select(
        "place_name", "kind", "title", "metric", "anchor_date", "weeks_back", "d_date", "t_time", "value"
    )


__all__ = [
    "FRAME_KEYS",
    "PANEL_COLUMNS",
    "destination_panel",
    "panel_by_name",
    "panel_elements",
    "resolve_names",
    "source_panel",
    "toll_panel",
]
