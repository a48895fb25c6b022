"""Jobs and reports on a few rows made up for each test, with results worked out by hand."""

import datetime as dt

import pytest

from viaflux.operators.incidents import traffic_incidents
from viaflux.operators.rollup import route_minute_rollup
from viaflux.operators.routes import vehicles_on_road
from viaflux.operators.transits import source_to_raw
from viaflux.plans import loading, reports, stream_jobs
from viaflux.plans.jobs import fresh_store
from viaflux.schemas import AGGR, LANE_MESSAGES, MINUTE_ROLLUPS
from viaflux.sources import lane_messages as lm
from viaflux.sources.topology import TOLL_PLAZAS
from viaflux.streaming import rollup_stream
from viaflux.streaming.ingest import Ingest, stream_landing
from viaflux.streaming.transit_stream import TransitStream
from viaflux.workspace import fresh_folder


def messages(spark, rows):
    """Lane messages of station 6 from (transit time, source, destination, minutes until received)."""
    made = []
    for i, (at, source, destination, late) in enumerate(sorted(rows, key=lambda r: r[0] + dt.timedelta(minutes=r[3])), 1):
        seconds = at.hour * 3600 + at.minute * 60 + at.second
        entered = at - dt.timedelta(minutes=10)
        entry = (entered.date(), entered.hour * 3600 + entered.minute * 60 + entered.second)
        made.append((i, i, 6, 2, at.date(), seconds, "0000000000", source, destination, 1, 0, 1, 3, *entry, 1, 0, at + dt.timedelta(minutes=late)))
    return spark.createDataFrame(made, LANE_MESSAGES)


@pytest.fixture(scope="module")
def plazas(spark):
    place = lambda number: (number, f"place {number}", 0.0, 0.0)
    return spark.createDataFrame([("North", 6, 0.0, 0.0, 14, 31, [place(14)], [place(31)])], TOLL_PLAZAS)


def test_the_series_covers_days_with_only_early_minutes_or_other_routes(spark, plazas, tmp_path):
    rows = [(dt.datetime(2026, 3, 2, 0, 5), 14, 31, 0), (dt.datetime(2026, 3, 4, 8), 14, 31, 0), (dt.datetime(2026, 3, 6, 9), 3, 53, 0)]
    messages(spark, rows).write.parquet(str(tmp_path / "lane_messages.parquet"))
    plazas.write.parquet(str(tmp_path / "toll_plazas.parquet"))
    series = reports.hourly_rate_from_source(spark, str(tmp_path))
    assert {r.d_date: r["count"] for r in series.groupBy("d_date").count().collect()} == {f"2026-03-0{day}": 1429 for day in range(2, 7)}
    busy = [(r.d_date, r.t_time, r.vehicles_per_hour) for r in series.where("vehicles_per_hour > 0").collect()]
    assert sorted(busy) == [("2026-03-04", f"08:0{minute}", 6.0) for minute in range(10)]


def test_closing_a_day_merges_the_minutes_that_late_rows_published_again(spark):
    root = fresh_folder(spark, "late-test")
    eight = dt.datetime(2026, 3, 2, 8)
    # Seven minutes in order, and one more vehicle of the first that arrives half an hour later.
    source = messages(spark, [(eight + dt.timedelta(minutes=i), 14, 31, 0) for i in range(7)] + [(eight + dt.timedelta(seconds=9), 14, 31, 30)])
    store = fresh_store(spark, "late_test")
    Ingest(spark, f"{root}/landing").land(source, eight + dt.timedelta(hours=1))
    stream = TransitStream(spark, f"{root}/landing", f"{root}/stream", store)
    stream.run_available()
    # Five minutes stay open; the late row reopens 08:00, which is then the oldest of six again.
    assert sorted((r.Time, r.AHT) for r in store.aggr().collect()) == [("08:00", 1), ("08:00", 1), ("08:01", 1)]
    stream.flush()
    assert [tuple(r) for r in loading.close_days(store, source).collect()] == [("2026-03-02", 8, 8, 8, 7, 8)]
    assert sorted((r.Time, r.AHT) for r in store.aggr().collect()) == [("08:00", 2), *[(f"08:0{i}", 1) for i in range(1, 7)]]


def test_repair_replaces_only_days_that_differ_and_that_the_source_has(spark):
    row = lambda day, minute, count, travel=60, source=14: (source, 31, f"2026-03-0{day}", minute, count, travel)
    store = fresh_store(spark, "repair_test")
    # Day 1 is gone from the source, 2 agrees once its repeated minute is merged, 3 counts too few, 4 has a row without a source.
    kept = [row(1, "08:00", 5), row(2, "08:00", 1, 0), row(2, "08:00", 2), row(3, "08:00", 1), row(4, "08:00", 1), row(4, "08:01", 1, source=None)]
    store.append_aggr(spark.createDataFrame(kept, AGGR))
    fresh = spark.createDataFrame([row(2, "08:00", 3), row(3, "08:00", 2), row(3, "08:05", 1), row(4, "08:00", 1), row(5, "08:00", 7)], AGGR)
    first = {tuple(r) for r in loading.repair_days(store, fresh).collect()}
    assert first == {
        ("2026-03-01", 5, 0, 1, False),
        ("2026-03-02", 3, 3, 0, False),
        ("2026-03-03", 1, 3, 2, True),
        ("2026-03-04", 2, 1, 1, True),
        ("2026-03-05", 0, 7, 1, True),
    }
    days = lambda: sorted((r.Date, r.Time, r.AHT) for r in store.aggr().collect())
    after = days()
    assert after == sorted([("2026-03-01", "08:00", 5), ("2026-03-02", "08:00", 1), ("2026-03-02", "08:00", 2), ("2026-03-03", "08:00", 2)]
                           + [("2026-03-03", "08:05", 1), ("2026-03-04", "08:00", 1), ("2026-03-05", "08:00", 7)])
    assert not any(r.reloaded for r in loading.repair_days(store, fresh).collect()) and days() == after


def test_incidents_are_unbroken_runs_beside_both_earlier_weeks(spark, plazas):
    rows = []
    for day, travel in (("2026-03-02", 600), ("2026-03-09", 620), ("2026-03-16", 600)):
        rows += [(14, 31, day, f"{hour:02d}:{minute:02d}", 2, travel) for hour in (8, 9) for minute in range(60)]
    # On the third Monday 08:20 to 08:29 take 931 seconds (more than 1.5 times 620), 08:40 takes 930, and 09:30 to 09:49 are empty.
    slow = {f"08:{minute}": 931 for minute in range(20, 30)} | {"08:40": 930}
    changed = [(*r[:5], slow.get(r[3], r[5])) if r[2] == "2026-03-16" else r for r in rows if not (r[2] == "2026-03-16" and "09:30" <= r[3] <= "09:49")]
    found = traffic_incidents(spark.createDataFrame(changed, MINUTE_ROLLUPS), plazas).collect()
    # The travel series shows the fastest of five minutes, the rate the mean of ten: under half of 120 from the sixth empty minute on.
    assert {tuple(r)[3:] for r in found} == {
        ("2026-03-16", "slow", "08:24", "08:29", 6, 931 / 60),
        ("2026-03-16", "quiet", "09:35", "09:53", 19, 0.0),
    }


def test_vehicles_are_on_the_road_from_entry_until_their_transit(spark, plazas):
    # Trips take ten minutes: one over midnight, one that begins before the first day with a transit.
    rows = [(dt.datetime(2026, 3, 3, 0, 5), 14, 31, 0), (dt.datetime(2026, 3, 3, 0, 5, 30), 14, 31, 0), (dt.datetime(2026, 3, 2, 0, 2), 14, 31, 0)]
    found = {(r.d_date, r.t_time): r.vehicles for r in vehicles_on_road(messages(spark, rows), plazas).collect()}
    late = {("2026-03-02", "23:55"): 1} | {("2026-03-02", f"23:5{i}"): 2 for i in range(6, 10)}
    assert found == late | {("2026-03-03", f"00:0{i}"): 2 for i in range(5)} | {("2026-03-03", "00:05"): 1, ("2026-03-02", "00:00"): 1, ("2026-03-02", "00:01"): 1}


def test_the_bounded_stream_drops_only_what_its_closed_windows_had(spark):
    root = fresh_folder(spark, "bounded-test")
    eight = dt.datetime(2026, 3, 2, 8)
    minute = lambda n: eight + dt.timedelta(minutes=n)
    # Received in three batches: 08:00 and 08:50; then 08:00 again and 08:30; then 08:49.
    source = messages(spark, [(minute(0), 14, 31, 0), (minute(50), 14, 31, 0), (eight + dt.timedelta(seconds=5), 14, 31, 60)]
                      + [(minute(30), 14, 31, 31), (minute(49), 14, 31, 30)])
    for last in (55, 65, 90):
        Ingest(spark, f"{root}/landing").land(source, minute(last))
        rolled = rollup_stream.bounded_rollup_stream(stream_landing(spark, f"{root}/landing"))
        rollup_stream.run_available(rolled, f"{root}/changelog", f"{root}/checkpoint")
    found = {(r.window_start, r.AHT) for r in rollup_stream.latest_windows(spark, f"{root}/changelog").collect()}
    # The newest event was 08:50, so windows up to 08:20 were closed when the second 08:00 came.
    assert found == {(minute(0), 1), (minute(30), 1), (minute(49), 1), (minute(50), 1)}


@pytest.mark.parametrize("name", ["incremental_ingest", "stream_transit_load", "stream_holdback", "stream_minute_rollup", "online_toll_view"])
def test_an_empty_source_gives_empty_results(spark, plazas, tmp_path, name):
    spark.createDataFrame([], LANE_MESSAGES).write.parquet(str(tmp_path / "lane_messages.parquet"))
    plazas.write.parquet(str(tmp_path / "toll_plazas.parquet"))
    assert getattr(stream_jobs, name)(spark, str(tmp_path)).isEmpty()


def test_jdbc_slices_cover_every_index_once_and_keep_the_filter():
    where = lm.day_where("2026-03-23", cursor=7)
    assert where == "d_data_c = DATE '2026-03-23' AND indice > 7 AND n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0"
    assert lm.index_slices(where, 10, 20, 3) == [
        f"{where} AND indice >= 10 AND indice < 13",
        f"{where} AND indice >= 13 AND indice < 17",
        f"{where} AND indice >= 17 AND indice < 21",
    ]
    assert lm.index_slices("x", 5, 5, 8) == ["x AND indice >= 5 AND indice < 6"]
    with pytest.raises(ValueError):
        lm.day_where("2026-03-23' OR 1 = 1")


def test_the_source_converts_times_and_zero_dates():
    query = lm.slice_query("tolls.messages", "indice > 1", lm.MYSQL_COLUMNS)
    assert query.startswith("(SELECT indice, n_mensaxe_c, ") and query.endswith(" FROM tolls.messages WHERE indice > 1) s")
    assert "TIME_TO_SEC(t_hora_c) AS t_hora_c" in query and "NULLIF(d_obu_data, '0000-00-00') AS d_obu_data" in query
