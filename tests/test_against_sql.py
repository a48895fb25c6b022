"""Every query that has reference SQL returns the same rows as that SQL, on the
small table set and on the set with nulls, repeats and repeated keys."""

import pytest

from compare import assert_same_rows
from viaflux.plans import jobs, reports, stream_jobs
from viaflux.plans.oracle import oracle_queries

QUERIES = {
    name: fn
    for module in (reports, jobs, stream_jobs)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
}
QUERIES["jdbc_day_extract"] = reports.day_extract

SQL = oracle_queries()
NAMES = sorted(SQL)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, duck_small, name):
    assert name in QUERIES, f"no query function for {name}"
    assert_same_rows(QUERIES[name](spark, small_dir), duck_small, SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, duck_odd, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), duck_odd, SQL[name])
