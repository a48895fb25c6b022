"""Toll plaza topology: each plaza's exit station, main route, sources and destinations.

The topology is a small dimension (a handful of plazas with a few sources
and destinations each). The route catalog pairs every source of a plaza
with every destination of the same plaza; that product is the definition of
the plaza's routes and is bounded by the topology, never by traffic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLACE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TOLL_PLAZAS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("n_station", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("main_source", T.LongType()),
        T.StructField("main_destination", T.LongType()),
        T.StructField("source", T.ArrayType(_PLACE)),
        T.StructField("destination", T.ArrayType(_PLACE)),
    ]
)


def read_toll_plazas(spark: SparkSession, path: str) -> DataFrame:
    """Read the topology table with its declared schema."""
    return spark.read.schema(TOLL_PLAZAS).parquet(path)


def route_catalog(plazas: DataFrame) -> DataFrame:
    """Every (source, destination) pair of every plaza, with names and the main-route flag."""
    src = plazas.select(
        F.col("name").alias("plaza"),
        "main_source",
        "main_destination",
        "destination",
        F.explode("source").alias("s"),
    )
    pairs = src.select(
        "plaza", "main_source", "main_destination", "s", F.explode("destination").alias("d")
    )
    return pairs.select(
        "plaza",
        F.col("s.id").alias("n_source"),
        F.col("s.name").alias("source_name"),
        F.col("d.id").alias("n_destination"),
        F.col("d.name").alias("destination_name"),
        (
            F.coalesce(
                (F.col("s.id") == F.col("main_source"))
                & (F.col("d.id") == F.col("main_destination")),
                F.lit(False),
            )
        ).alias("is_main"),
    )


def catalog_routes(plazas: DataFrame) -> DataFrame:
    """(plaza, n_source, n_destination) for every catalog route."""
    return route_catalog(plazas).select("plaza", "n_source", "n_destination")


def plaza_sources(plazas: DataFrame) -> DataFrame:
    """(plaza, n_source, source_name) for every source of every plaza."""
    return plazas.select(F.col("name").alias("plaza"), F.explode("source").alias("s")).select(
        "plaza", F.col("s.id").alias("n_source"), F.col("s.name").alias("source_name")
    )


def plaza_destinations(plazas: DataFrame) -> DataFrame:
    """(plaza, n_destination, destination_name) for every destination of every plaza."""
    return plazas.select(
        F.col("name").alias("plaza"), F.explode("destination").alias("d")
    ).select(
        "plaza",
        F.col("d.id").alias("n_destination"),
        F.col("d.name").alias("destination_name"),
    )
