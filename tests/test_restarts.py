"""Restarts of the ingest, and stored text that only nearly has the right shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viaflux.functions import temporal
from viaflux.operators.rollup import compact_aggr, route_minute_rollup
from viaflux.operators.transits import source_to_raw
from viaflux.plans import loading, tables
from viaflux.plans.jobs import fresh_store
from viaflux.sources.lane_messages import transit_filter, typed_messages
from viaflux.streaming import ingest as ingest_module
from viaflux.streaming.ingest import Ingest
from viaflux.streaming.transit_stream import TransitStream, load_live
from viaflux.workspace import fresh_folder, make_folder, names_in


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_restart_at_a_later_minute_lands_each_message_once(spark, small_dir):
    landing = fresh_folder(spark, "restart-test")
    messages = tables.lane_messages(spark, small_dir)
    assert Ingest(spark, landing).land(messages, dt.datetime(2026, 3, 20)) > 0
    restarted = Ingest(spark, landing)
    assert restarted.land(messages, dt.datetime(2026, 5, 1)) > 0
    landed = restarted.landed()
    assert landed.count() == landed.select("indice").distinct().count()
    assert restarted.land(messages, dt.datetime(2026, 5, 2)) == 0


def test_a_half_written_increment_and_an_empty_first_poll_stop_nothing(spark, small_dir):
    root = fresh_folder(spark, "restart-test")
    messages = tables.lane_messages(spark, small_dir)
    ingest = Ingest(spark, f"{root}/landing")
    assert ingest.land(messages, dt.datetime(2000, 1, 1)) == 0
    TransitStream(spark, f"{root}/landing", f"{root}/stream").run_available()
    # What a crash in the middle of a write leaves behind.
    messages.limit(5).write.parquet(f"{root}/landing/_staged-before-a-crash")
    landed = ingest.land(messages, dt.datetime(2026, 5, 1))
    assert landed == ingest.landed().count() == transit_filter(messages).count()


def test_a_poll_neither_lists_nor_reads_earlier_increments(spark, small_dir, monkeypatch):
    landing = fresh_folder(spark, "restart-test")
    messages = tables.lane_messages(spark, small_dir)
    ingest = ingest_module.Ingest(spark, landing)
    assert ingest.land(messages, dt.datetime(2026, 3, 10)) > 0
    # An increment that can't be read, and a listing that fails.
    (only,) = [name for name in names_in(spark, landing) if name.startswith("increment-")]
    make_folder(spark, f"{landing}/{only}/part-broken.parquet")
    monkeypatch.setattr(ingest_module, "names_in", lambda *_: pytest.fail("listed the landing area"))
    assert ingest.land(messages, dt.datetime(2026, 3, 20)) > 0


def test_a_live_load_keeps_only_what_the_next_minute_needs(spark, small_dir):
    root = fresh_folder(spark, "live-test")
    messages = tables.lane_messages(spark, small_dir)
    store = fresh_store(spark, "live_test")
    days = iter([dt.datetime(2026, 3, day, 0, 0, 5) for day in range(4, 8)])
    clock = [next(days)]

    def sleep(seconds):
        clock[0] = next(days, None)

    ingest, stream = Ingest(spark, f"{root}/landing"), TransitStream(spark, f"{root}/landing", f"{root}/stream", store)
    load_live(ingest, stream, lambda: messages, stopped=lambda: clock[0] is None, now=lambda: clock[0], sleep=sleep)
    assert len([n for n in names_in(spark, f"{root}/landing") if n.startswith("increment-")]) == 1
    assert len(names_in(spark, f"{root}/stream/open")) == 2
    loaded = source_to_raw(messages.where(F.col("ts_received") < F.lit("2026-03-07").cast("timestamp_ntz")))
    assert same_rows(store.raw(), loaded)
    assert same_rows(compact_aggr(store.aggr()), route_minute_rollup(loaded))


def test_a_backlog_is_taken_in_bounded_increments(spark, small_dir):
    messages = tables.lane_messages(spark, small_dir)
    ingest = Ingest(spark, fresh_folder(spark, "backlog-test"))
    now = dt.datetime(2026, 4, 20)
    ends = ingest.due_windows(messages, None, now)
    assert ends[-1] == now and len(ends) > 40
    assert all(b - a <= dt.timedelta(days=1) for a, b in zip(ends, ends[1:]))
    assert ingest.due_windows(messages, now - dt.timedelta(minutes=3), now) == [now]


def test_stopping_with_a_flush_and_starting_again_counts_each_vehicle_once(spark, small_dir):
    root = fresh_folder(spark, "restart-test")
    messages = tables.lane_messages(spark, small_dir)
    store = fresh_store(spark, "flush_test")
    for end in (dt.datetime(2026, 3, 20), dt.datetime(2026, 5, 1)):
        assert Ingest(spark, f"{root}/landing").land(messages, end) > 0
        stream = TransitStream(spark, f"{root}/landing", f"{root}/stream", store)
        stream.run_available()
        stream.flush()
        stream.flush()
    assert same_rows(compact_aggr(store.aggr()), route_minute_rollup(source_to_raw(messages)))


def test_a_batch_that_runs_again_adds_nothing(spark, small_dir):
    root = fresh_folder(spark, "replay-test")
    messages = tables.lane_messages(spark, small_dir)
    store = fresh_store(spark, "replay_test")
    stream = TransitStream(spark, f"{root}/landing", f"{root}/stream", store)
    ingest = Ingest(spark, f"{root}/landing")
    for batch_id, end in enumerate([dt.datetime(2026, 3, 12), dt.datetime(2026, 3, 20)]):
        ingest.land(messages, end)
        batch = ingest.landed().where(F.col("ts_received") >= F.lit("2026-03-12").cast("timestamp_ntz")) if batch_id else ingest.landed()
        stream._load(batch, batch_id)
    raw, aggr = store.raw().collect(), store.aggr().collect()
    TransitStream(spark, f"{root}/landing", f"{root}/stream", store)._load(batch, 1)
    key = lambda row: tuple(str(value) for value in row)
    assert sorted(store.raw().collect(), key=key) == sorted(raw, key=key)
    assert sorted(store.aggr().collect(), key=key) == sorted(aggr, key=key)


def test_a_day_loaded_live_is_scanned_deleted_closed_and_reloaded_like_any_other(spark, small_dir):
    root, day = fresh_folder(spark, "close-test"), "2026-03-23"
    messages = tables.lane_messages(spark, small_dir)
    store = fresh_store(spark, "close_test")
    for end in (dt.datetime(2026, 3, 23, 9), dt.datetime(2026, 5, 1)):
        Ingest(spark, f"{root}/landing").land(messages, end)
        stream = TransitStream(spark, f"{root}/landing", f"{root}/stream", store)
        stream.run_available()
    stream.flush()
    expected = source_to_raw(messages)
    assert same_rows(store.raw_day(day), expected.where(F.col("D_Date") == day)) and not store.aggr_day(day).isEmpty()
    report = loading.close_days(store, messages).collect()
    assert {r.D_Date: r.raw_rows for r in report} == {r.D_Date: r["count"] for r in expected.groupBy("D_Date").count().collect()}
    assert all(r.live_vehicles == r.closed_vehicles and r.closed_rows <= r.live_rows for r in report)
    assert store.live_days() == [] and loading.close_days(store, messages).isEmpty()
    assert same_rows(store.raw(), expected) and same_rows(store.aggr(), route_minute_rollup(expected))
    store.delete_day(day)
    assert store.raw_day(day).isEmpty() and store.aggr_day(day).isEmpty()
    loading.reload_day(store, messages, day)
    assert same_rows(store.raw(), expected)


def test_polling_lands_every_minute_across_midnight(spark):
    clock = [dt.datetime(2026, 3, 20, 23, 58, 30)]
    ends = []

    class Recorder(Ingest):
        def due_windows(self, source, last, now):
            return [now]

        def land(self, source, window_end):
            ends.append(window_end)

    def sleep(seconds):
        clock[0] += dt.timedelta(seconds=seconds)

    Recorder(spark, "landing").poll(lambda: None, stopped=lambda: len(ends) == 3, now=lambda: clock[0], sleep=sleep)
    assert ends == [dt.datetime(2026, 3, 20, 23, 58), dt.datetime(2026, 3, 20, 23, 59), dt.datetime(2026, 3, 21)]


def test_a_minute_followed_by_a_newline_is_not_a_minute(spark):
    checks = [F.lit(text).rlike(temporal._HHMM_SHAPE) for text in ("08:05", "08:05\n")]
    assert tuple(spark.range(1).select(*checks).first()) == (True, False)


def test_source_columns_are_found_in_any_letter_case(spark):
    row = spark.range(1).selectExpr("id as Indice", "'6' as N_Estacion_C", "date'2026-03-02' as D_Data_C", "1 as other")
    assert typed_messages(row).dtypes == [("indice", "bigint"), ("n_estacion_c", "bigint"), ("d_data_c", "date")]
