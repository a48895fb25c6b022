"""The relational source of lane messages.

Two ways in: a Parquet copy of the table (``read_lane_messages``) and a
partitioned JDBC read of one day above a cursor (``jdbc_day_extract``). Both
give the same columns, so every later step is shared.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.schemas import LANE_MESSAGES, SOURCE_TRANSIT_COLUMNS

# Defaults of the plaza filter: the exit station and the first service lane.
DEFAULT_STATION = 6
DEFAULT_LANE_LIMIT = 20


def read_lane_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of the source table with its declared schema."""
    return spark.read.schema(LANE_MESSAGES).parquet(path)


def transit_condition(
    station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT, station_col: Column = None
) -> Column:
    """Completed transits of one exit station on its toll lanes.

    Keeps ``n_estacion_c = station``, ``n_via_c < lane_limit`` and
    ``n_avance_x = 0`` (advance messages are not transits). A NULL in any of
    these columns fails. ``station_col`` may replace the constant station,
    e.g. with a joined plaza's station.
    """
    target = station_col if station_col is not None else F.lit(station)
    return (
        (F.col("n_estacion_c") == target)
        & (F.col("n_via_c") < F.lit(lane_limit))
        & (F.col("n_avance_x") == 0)
    )


def transit_filter(
    messages: DataFrame, station=DEFAULT_STATION, lane_limit=DEFAULT_LANE_LIMIT
) -> DataFrame:
    """Keep the completed transits of one plaza station; all columns unchanged."""
    return messages.where(transit_condition(station, lane_limit))


def day_extract(
    messages: DataFrame,
    day: str,
    cursor: int = 0,
    station=DEFAULT_STATION,
    lane_limit=DEFAULT_LANE_LIMIT,
) -> DataFrame:
    """One day's filtered transits above an exclusive cursor, in transit-time order.

    Returns ``indice`` and the fifteen transit columns, values unchanged.
    The filter reaches the scan (Parquet row groups or the JDBC WHERE clause).
    """
    rows = messages.where(
        (F.col("d_data_c") == F.lit(day).cast("date"))
        & (F.col("indice") > F.lit(cursor))
        & transit_condition(station, lane_limit)
    )
    return rows.select("indice", *SOURCE_TRANSIT_COLUMNS).orderBy("t_hora_c")


def typed_messages(source: DataFrame) -> DataFrame:
    """The known columns of ``source`` under their own names and types, found in any letter case."""
    present = {name.lower() for name in source.columns}
    return source.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANE_MESSAGES.fields if f.name.lower() in present]
    )


# How a MySQL source gives the columns whose types differ: times of day as seconds, zero dates as NULL.
MYSQL_COLUMNS = {
    "t_hora_c": "TIME_TO_SEC(t_hora_c)",
    "t_obu_time": "TIME_TO_SEC(t_obu_time)",
    "d_obu_data": "NULLIF(d_obu_data, '0000-00-00')",
}


def day_where(day: str, cursor: int = 0, station: int = DEFAULT_STATION, lane_limit: int = DEFAULT_LANE_LIMIT) -> str:
    """The WHERE clause of one day's completed transits above a cursor."""
    return (
        f"d_data_c = DATE '{dt.date.fromisoformat(day)}' AND indice > {int(cursor)} AND n_estacion_c = {int(station)}"
        f" AND n_via_c < {int(lane_limit)} AND n_avance_x = 0"
    )


def index_slices(where: str, first: int, last: int, parts: int) -> list[str]:
    """``where`` split into at most ``parts`` clauses over equal stretches of indice from ``first`` to ``last``."""
    parts = max(1, min(parts, last - first + 1))
    starts = [first + (last - first + 1) * i // parts for i in range(parts + 1)]
    return [f"{where} AND indice >= {a} AND indice < {b}" for a, b in zip(starts, starts[1:])]


def slice_query(table: str, where: str, columns: dict[str, str] | None = None) -> str:
    """The transit columns of the matching rows as a subquery; ``columns`` gives SQL for some of them."""
    found = columns or {}
    names = ["indice", *SOURCE_TRANSIT_COLUMNS]
    shown = [f"{found[name]} AS {name}" if name in found else name for name in names]
    return f"(SELECT {', '.join(shown)} FROM {table} WHERE {where}) s"


def jdbc_day_extract(
    spark: SparkSession,
    url: str,
    table: str,
    day: str,
    cursor: int = 0,
    station=DEFAULT_STATION,
    lane_limit=DEFAULT_LANE_LIMIT,
    num_partitions: int = 8,
    properties: dict = None,
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Read one day's transits above a cursor straight from a JDBC source, in transit-time order.

    One small aggregate query finds the smallest and largest matching index;
    ``num_partitions`` connections then each fetch a stretch between them, with
    all filters in the WHERE clause. ``columns`` gives SQL for columns that the
    source must convert, such as ``MYSQL_COLUMNS``.
    """
    props = dict(properties or {})
    where = day_where(day, cursor, station, lane_limit)
    bounds = spark.read.jdbc(url, f"(SELECT MIN(indice) AS lo, MAX(indice) AS hi FROM {table} WHERE {where}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.createDataFrame([], LANE_MESSAGES).select("indice", *SOURCE_TRANSIT_COLUMNS)
    slices = index_slices(where, int(bounds[0]), int(bounds[1]), num_partitions)
    parts = [spark.read.jdbc(url, slice_query(table, part, columns), properties=props) for part in slices]
    return typed_messages(reduce(DataFrame.unionAll, parts)).orderBy("t_hora_c")
