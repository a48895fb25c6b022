"""Reference SQL of the queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL what the query of that name
returns, over views named after the input tables (``lane_messages``,
``minute_rollups``, ``toll_plazas``, ``extract_lines``, ``panel_requests``).
The text is written for DuckDB; the tests run it next to the Spark query and
compare the results.
"""

from importlib import resources


def oracle_queries() -> dict:
    """Query name -> reference SQL text, for every query that has one."""
    folder = resources.files("viaflux.plans").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
