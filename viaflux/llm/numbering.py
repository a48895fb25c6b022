"""Gapless numbers within groups of any size, without one task per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000


def number_rows(
    rows: DataFrame, group: list[str], order: list[Column], name: str, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """``rows`` with a column ``name`` that counts from 0 without gaps in each group.

    Each group is dealt by a hash of ``order`` into parts of about
    ``rows_per_part`` rows; a part is numbered on its own and shifted by the
    sizes of the parts before it, so a group that holds most rows is spread
    over many tasks. Rows that are equal in ``order`` are numbered in any order.
    """
    parts = max(1, -(-rows.count() // rows_per_part))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*group, "__part"]
    shifts = (
        dealt.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__shift", F.sum("__rows").over(Window.partitionBy(*group).orderBy("__part")) - F.col("__rows"))
        .drop("__rows")
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        dealt.withColumn("__within", within)
        .join(shifts, keys)
        .withColumn(name, F.col("__within") + F.col("__shift"))
        .drop("__part", "__within", "__shift")
    )
