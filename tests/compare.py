"""Order-insensitive comparison of a Spark result with a DuckDB result.

The Spark rows travel to DuckDB as Arrow; both sides are then compared as
multisets (EXCEPT ALL in both directions), with doubles rounded to nine
decimals and dates and timestamps compared as timestamps.
"""

import duckdb


def _canon(con, rel: str, columns) -> str:
    described = con.sql(f"DESCRIBE SELECT * FROM {rel}").fetchall()
    types = {row[0]: row[1] for row in described}
    parts = []
    for got_name, name in zip(columns, types):
        t = types[name].upper()
        q = f'"{name}"'
        if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
            expr = f"round(CAST({q} AS DOUBLE), 9)"
        elif t in ("DATE",) or t.startswith("TIMESTAMP"):
            expr = f"CAST({q} AS TIMESTAMP)"
        elif t in ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT", "UTINYINT", "USMALLINT", "UINTEGER", "UBIGINT"):
            expr = f"CAST({q} AS BIGINT)"
        else:
            expr = q
        parts.append(f'{expr} AS "{got_name}"')
    return f"SELECT {', '.join(parts)} FROM {rel}"


def assert_same_rows(spark_df, duck_con, sql: str) -> int:
    """Spark and DuckDB return the same multiset of rows under the same column names."""
    got = spark_df.toArrow()
    con = duckdb.connect()
    con.register("got_rows", got)
    want = duck_con.execute(sql).to_arrow_table()
    con.register("want_rows", want)
    got_cols = list(got.column_names)
    want_cols = list(want.column_names)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    n_got = con.sql("SELECT count(*) FROM got_rows").fetchall()[0][0]
    n_want = con.sql("SELECT count(*) FROM want_rows").fetchall()[0][0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    g = _canon(con, "got_rows", got_cols)
    w = _canon(con, "want_rows", got_cols)
    extra = con.sql(f"({g}) EXCEPT ALL ({w})").limit(5).fetchall()
    missing = con.sql(f"({w}) EXCEPT ALL ({g})").limit(5).fetchall()
    assert not extra and not missing, f"only in Spark: {extra}\nonly in SQL: {missing}"
    return n_got
