"""Behaviour that reference SQL cannot state: poll-by-poll streaming against a
brute-force simulation, idempotent reloads, round trips and plan shapes."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from viaflux import workspace
from viaflux.operators import quality
from viaflux.operators.rollup import route_minute_rollup
from viaflux.operators.transits import source_raw, source_to_raw
from viaflux.plans import jobs, loading, reports, stream_jobs, tables
from viaflux.schemas import AGGR
from viaflux.sources.store import TransitStore
from viaflux.streaming import holdback as hb
from viaflux.streaming.ingest import Ingest
from viaflux.streaming.transit_stream import poll_of


# ---- the count-based hold-back, poll by poll ------------------------------------------


def simulate_holdback(rows: pd.DataFrame, hold_back: int = 5):
    """Open buckets keyed by (Date, Time); after each poll close the oldest while more
    than ``hold_back`` are open. Returns (published, flushed) as lists of tuples."""
    open_buckets, published = {}, []

    def rollup(bucket_rows):
        agg = {}
        for r in bucket_rows:
            if pd.isna(r.Source) or pd.isna(r.Destination):
                continue
            a = agg.setdefault((int(r.Source), int(r.Destination)), [0, None])
            a[0] += 0 if pd.isna(r.N_Message) else 1
            if r.Travel_Time_Second > 0:
                a[1] = r.Travel_Time_Second if a[1] is None else min(a[1], r.Travel_Time_Second)
        return [(s, d, n, int(t or 0)) for (s, d), (n, t) in agg.items()]

    for poll, group in rows.sort_values("poll_start").groupby("poll_start", sort=True):
        for r in group.itertuples():
            open_buckets.setdefault((r.Date, r.Time), []).append(r)
        while len(open_buckets) > hold_back:
            key = min(open_buckets)
            for s, d, n, t in rollup(open_buckets.pop(key)):
                published.append((pd.Timestamp(poll), s, d, key[0], key[1], n, t))
    flushed = [(s, d, k[0], k[1], n, t) for k, rs in sorted(open_buckets.items()) for s, d, n, t in rollup(rs)]
    return published, flushed


def source_polls(spark, data_dir) -> pd.DataFrame:
    messages = tables.lane_messages(spark, data_dir)
    rows = (
        messages.where("n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0")
        .select(F.date_trunc("minute", "ts_received").cast("timestamp_ntz").alias("poll_start"), "*")
    )
    out = source_raw(rows, keep=("poll_start",)).select(
        "poll_start",
        F.col("D_Date").alias("Date"),
        F.substring("T_Time", 1, 5).alias("Time"),
        F.col("N_Source").alias("Source"),
        F.col("N_Destination").alias("Destination"),
        "N_Message",
        "Travel_Time_Second",
    )
    pdf = out.toPandas()
    return pdf[pdf.Date.notna() & pdf.Time.notna()]


@pytest.fixture(scope="module")
def live_store(spark):
    return jobs.fresh_store(spark, "behaviour")


@pytest.fixture(scope="module")
def transit_stream(spark, small_dir, live_store):
    return stream_jobs._transit_stream(spark, small_dir, "behaviour", live_store)


def test_stream_holdback_matches_simulation(spark, small_dir, transit_stream):
    published, flushed = simulate_holdback(source_polls(spark, small_dir))
    rel = transit_stream.releases()
    got = rel.where("poll_start is not null").select(
        "poll_start", "Source", "Destination", "Date", "Time", "AHT", "Travel_Time"
    ).toPandas()
    want = pd.DataFrame(published, columns=list(got.columns))
    cols = list(got.columns)
    g = got.astype(str).sort_values(cols).reset_index(drop=True)
    w = want.astype(str).sort_values(cols).reset_index(drop=True)
    assert len(g) == len(w)
    pd.testing.assert_frame_equal(g, w)
    got_flush = sorted(
        tuple(r) for r in rel.where("poll_start is null").select("Source", "Destination", "Date", "Time", "AHT", "Travel_Time").collect()
    )
    assert got_flush == sorted(flushed)


def test_stream_compacted_equals_batch_rollup(spark, small_dir, live_store, transit_stream):
    merged = live_store.aggr().groupBy("Date", "Time", "Source", "Destination").agg(
        F.sum("AHT").alias("AHT"), F.coalesce(F.min(F.when(F.col("Travel_Time") > 0, F.col("Travel_Time"))), F.lit(0)).alias("Travel_Time")
    )
    batch = reports.route_minute_rollup(spark, small_dir)
    cols = ["Source", "Destination", "Date", "Time", "AHT", "Travel_Time"]
    assert merged.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(merged.select(*cols)).count() == 0


def test_stream_raw_sink_has_every_row_once(spark, small_dir, live_store, transit_stream):
    raw = live_store.raw()
    batch = source_to_raw(tables.lane_messages(spark, small_dir))
    assert raw.count() == batch.count()
    assert raw.exceptAll(batch).count() == 0


def test_hold_back_is_split_invariant(spark, small_dir):
    """Releasing in two micro-batches with carried state equals one pass."""
    messages = tables.lane_messages(spark, small_dir)

    rows = source_raw(
        messages.where("n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0").withColumn(
            "poll_start", F.date_trunc("minute", "ts_received").cast("timestamp_ntz")
        ),
        keep=("poll_start",),
    ).withColumn("poll", poll_of(F.col("poll_start")))
    polls = hb.poll_rollups(rows)
    whole, whole_open = hb.hold_back_step(polls)
    cut = polls.agg(F.expr("percentile(poll, 0.5)")).first()[0]
    first, still_open = hb.hold_back_step(polls.where(F.col("poll") <= cut))
    second, second_open = hb.hold_back_step(polls.where(F.col("poll") > cut), still_open)
    split = first.unionByName(second)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert second_open.exceptAll(whole_open).count() == 0 and whole_open.exceptAll(second_open).count() == 0


def test_ingest_resumes_after_crash_and_lands_nothing_twice(spark, small_dir, tmp_path):
    messages = tables.lane_messages(spark, small_dir)
    ingest = Ingest(spark, str(tmp_path / "landing"))
    ends = [dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 20), dt.datetime(2026, 4, 20)]
    ingest.land(messages, ends[0])
    assert ingest.land(messages, ends[0]) == 0  # an empty poll lands nothing
    ingest.land(messages, ends[1])
    restarted = Ingest(spark, str(tmp_path / "landing"))
    assert restarted.land(messages, ends[1]) == 0
    restarted.land(messages, ends[2])
    landed = restarted.landed()
    want = messages.where("n_estacion_c = 6 AND n_via_c < 20 AND n_avance_x = 0")
    assert landed.count() == want.count()
    assert landed.select("indice").distinct().count() == want.count()
    assert restarted.cursor() == want.agg(F.max("indice")).first()[0]


# ---- table jobs --------------------------------------------------------------------------


def test_reload_is_idempotent_and_keeps_other_days(spark, small_dir):
    store = jobs.fresh_store(spark, "reload_test")
    messages = tables.lane_messages(spark, small_dir)
    loading.backfill(store, messages, "2026-03-02", "2026-04-13")
    before_raw = store.raw().where(F.col("D_Date") != "2026-03-23").count()
    before = store.aggr().where(F.col("Date") != "2026-03-23").count()
    loading.reload_day(store, messages, "2026-03-23")
    once = store.aggr().where(F.col("Date") == "2026-03-23").collect()
    loading.reload_day(store, messages, "2026-03-23")
    twice = store.aggr().where(F.col("Date") == "2026-03-23").collect()
    assert sorted(once) == sorted(twice) and len(once) > 0
    assert store.aggr().where(F.col("Date") != "2026-03-23").count() == before
    assert store.raw().where(F.col("D_Date") != "2026-03-23").count() == before_raw


def test_reload_of_a_day_without_source_rows_clears_it(spark, small_dir):
    store = jobs.fresh_store(spark, "clear_test")
    messages = tables.lane_messages(spark, small_dir)
    store.append_raw(source_to_raw(messages).where(F.col("D_Date") == "2026-03-23").withColumn("D_Date", F.lit("2030-01-01")))
    store.append_aggr(route_minute_rollup(store.raw()))
    assert store.aggr().count() > 0
    loading.reload_day(store, messages, "2030-01-01")
    assert store.raw().where(F.col("D_Date") == "2030-01-01").count() == 0
    assert store.aggr().where(F.col("Date") == "2030-01-01").count() == 0


def test_replacing_days_computes_the_new_rows_once(spark, tmp_path):
    store = TransitStore(spark, "replaced_once", str(tmp_path)).create()
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    made = [(14, 31, "2026-03-02", "08:00", 2, 60), (14, 31, "2026-03-04", "08:01", 1, 0)]
    old = spark.createDataFrame([(14, 31, f"2026-03-0{day}", "09:00", 1, 0) for day in (2, 3, 5)], AGGR)
    store.append_aggr(old)
    store.replace_days("aggr", spark.createDataFrame(made, AGGR).mapInArrow(count, AGGR), ["2026-03-02", "2026-03-03", "2026-03-04"])
    assert passed.value == len(made)
    assert sorted(r["Date"] + r["Time"] for r in store.aggr().collect()) == ["2026-03-0208:00", "2026-03-0408:01", "2026-03-0509:00"]


def test_replaced_days_are_written_to_the_table_alone(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "shared_root", lambda spark: str(tmp_path))
    store = TransitStore(spark, "written_once", str(tmp_path / "tables")).create()
    old = spark.createDataFrame([(14, 31, f"2026-03-0{day}", "09:00", 1, 0) for day in (2, 3, 5)], AGGR)
    store.append_aggr(old)
    # Rows may come from the days that they replace, and there may be none.
    store.replace_days("aggr", store.aggr().where("Date = '2026-03-02'").withColumn("AHT", F.lit(7).cast("long")), ["2026-03-02"])
    store.replace_days("aggr", old.where("Date > '2027'"), ["2026-03-03"])
    assert sorted((r["Date"], r["AHT"]) for r in store.aggr().collect()) == [("2026-03-02", 7), ("2026-03-05", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]


@pytest.mark.parametrize("report", [reports.release_oldest_buckets, reports.hourly_rate_from_source])
def test_rollups_used_twice_are_read_back_not_computed_again(spark, small_dir, report):
    assert not [file for file in report(spark, small_dir).inputFiles() if "lane_messages" in file]


def test_backfill_with_start_not_before_today_changes_nothing(spark, small_dir):
    store = jobs.fresh_store(spark, "empty_backfill")
    messages = tables.lane_messages(spark, small_dir)
    assert loading.backfill(store, messages, "2026-04-13", "2026-04-13") == []
    assert loading.backfill(store, messages, "2026-04-20", "2026-04-13") == []
    assert store.raw().count() == 0 and store.aggr().count() == 0


def test_table_lifecycle_steps(spark, small_dir):
    steps = {(r.step, r.table_name): (r.present, r.n_rows) for r in jobs.table_lifecycle(spark, small_dir).collect()}
    assert steps[("create", "raw")] == (True, 0)
    assert steps[("load", "aggr")][1] == tables.minute_rollups(spark, small_dir).count()
    assert steps[("drop raw", "raw")] == (False, None)
    assert steps[("create after drop", "raw")] == (True, 0)


# ---- reports -------------------------------------------------------------------------------


def test_median_travel_is_within_rank_tolerance(spark, small_dir):
    raw = source_to_raw(tables.lane_messages(spark, small_dir))
    got = {(r.D_Date, r.N_Source, r.N_Destination): r for r in quality.route_daily_median_travel(raw).collect()}
    pdf = raw.where("Travel_Time_Second > 0 AND N_Source IS NOT NULL AND N_Destination IS NOT NULL").toPandas()
    groups = pdf.groupby(["D_Date", "N_Source", "N_Destination"])["Travel_Time_Second"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        v = sorted(values)
        n = len(v)
        row = got[tuple(int(k) if i else k for i, k in enumerate(key))]
        assert row.n_positive == n and row.min_travel == v[0] and row.max_travel == v[-1]
        target = -(-n // 2)
        ranks = [i + 1 for i, x in enumerate(v) if x == row.median_travel]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_quality_counts_add_up(spark, small_dir):
    audit = jobs.transit_quality_audit(spark, small_dir)
    bad = audit.where("positive_travel + zero_travel + negative_travel != transits OR repeated_rows < 0")
    assert bad.count() == 0


def test_rates_by_source_and_by_destination_sum_to_total(spark, small_dir):
    total = reports.hourly_rate_total(spark, small_dir)
    by_src = reports.hourly_rate_by_source(spark, small_dir).groupBy("plaza", "d_date", "t_time").agg(F.sum("vehicles_per_hour").alias("s"))
    by_dst = reports.hourly_rate_by_destination(spark, small_dir).groupBy("plaza", "d_date", "t_time").agg(F.sum("vehicles_per_hour").alias("s"))
    for part in (by_src, by_dst):
        j = total.join(part, ["plaza", "d_date", "t_time"])
        assert j.where(F.abs(F.coalesce("vehicles_per_hour", F.lit(0.0)) - F.coalesce("s", F.lit(0.0))) > 1e-6).count() == 0


def test_chronological_order_is_the_result(spark, small_dir):
    rows = [(r.d_date, r.t_time) for r in reports.chronological_order(spark, small_dir).collect()]
    assert rows == sorted(rows)
    day = [r.T_Time for r in jobs.raw_day_scan(spark, small_dir).collect()]
    assert day == sorted(day) and day
    extract = [r.t_hora_c for r in reports.day_extract(spark, small_dir).collect()]
    assert [x for x in extract if x is not None] == sorted(x for x in extract if x is not None)


# ---- plan shapes -----------------------------------------------------------------------------


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_is_one_aggregate_without_python_or_join(spark, small_dir):
    plan = plan_text(reports.route_minute_rollup(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(reports.transit_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(n_estacion_c), IsNotNull(n_via_c), IsNotNull(n_avance_x), EqualTo(n_estacion_c,6)" in plan


def test_catalog_semi_join_is_broadcast(spark, small_dir):
    plan = plan_text(reports.route_semi_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_no_query_plan_evaluates_python(spark, small_dir):
    for name in ("series_all_scopes", "toll_panel", "panel_by_name", "load_csv_extract"):
        fn = reports.all_scope_series if name == "series_all_scopes" else getattr(reports, name, None) or getattr(jobs, name)
        plan = plan_text(fn(spark, small_dir))
        assert "EvalPython" not in plan, name


def test_day_scans_prune_to_the_day_partition(spark, small_dir):
    store = jobs.fresh_store(spark, "prune_test")
    loading.backfill(store, tables.lane_messages(spark, small_dir), "2026-03-20", "2026-03-25")
    for df in (store.raw_day("2026-03-23"), store.aggr_day("2026-03-23")):
        plan = plan_text(df)
        assert "PartitionFilters: [" in plan and "2026-03-23" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_series_windows_are_partitioned_by_member_and_day(spark, small_dir):
    import re

    for fn in (reports.hourly_rate_total, reports.travel_minutes_by_route, reports.toll_panel):
        plan = plan_text(fn(spark, small_dir))
        specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
        assert specs, fn.__name__
        for spec in specs:
            assert "plaza" in spec and "d_date" in spec, (fn.__name__, spec)
