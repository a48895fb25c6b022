"""Readers for a folder of input tables (one Parquet file or folder per table)."""

from pyspark.sql import DataFrame, SparkSession

from viaflux.schemas import MINUTE_ROLLUPS
from viaflux.sources.lane_messages import read_lane_messages
from viaflux.sources.topology import read_toll_plazas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lane_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lane_messages(spark, table_path(data_dir, "lane_messages"))


def minute_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MINUTE_ROLLUPS).parquet(table_path(data_dir, "minute_rollups"))


def toll_plazas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_toll_plazas(spark, table_path(data_dir, "toll_plazas"))


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("path string, line_no long, line string").parquet(
        table_path(data_dir, "extract_lines")
    )


def panel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(
        "request_id long, requested_at timestamp_ntz, place_name string, anchor_date string"
    ).parquet(table_path(data_dir, "panel_requests"))
