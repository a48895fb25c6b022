"""Shards that are balanced in bytes, tokens and rows at once, by vector bin packing.

Rows with equal texts form a group and share a shard, unless they are more than
a shard holds. A group that is large against a shard is placed on its own;
there can only be a bounded number of those. All others are dealt by hash into a fixed number of bundles of falling
size. The driver places these few thousand units, largest first, each in the
shard whose residual capacity has the highest dot product with the unit; the
small ones at the end even out what is left.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaflux.llm.numbering import number_rows
from viaflux.operators.joins import sized_broadcast
from viaflux.workspace import stored

MEASURES = ("bytes", "tokens", "rows")
# A group is large from this share of one shard on.
LARGE_SHARE = 1 / 64
# One that no shard holds is cut into pieces of about this share.
PIECE_SHARE = 1 / 8
TIERS = 10
BUNDLES_PER_TIER = 512


def place(units: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``units`` has a row per unit and a column per measure.

    Measures count as shares of one shard's capacity. A unit goes where the dot
    product of its sizes with the residual capacities is highest.
    """
    capacity = np.maximum(units.sum(axis=0) / shards, 1e-9)
    sizes = units / capacity
    left = np.ones((shards, units.shape[1]))
    where = np.zeros(len(units), np.int64)
    for unit in np.lexsort((np.arange(len(units)), -sizes.max(axis=1))):
        where[unit] = np.argmax(left @ sizes[unit])
        left[where[unit]] -= sizes[unit]
    return where


def pack_groups(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, size, tokens, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is a row's bytes (default: those of the UTF-8 text); tokens are its
    words. Rows with equal texts share a shard unless their group is larger
    than one. Slots count from 0 without gaps in each shard.
    A null text is empty, a null id is a value like any other, repeated rows get
    a slot each. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) if size is None else size).cast("long").alias("bytes"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.md5(F.encode(text, "UTF-8")).alias("group"),
    )
    rows = stored(rows, "sharding")
    sums = [F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*sums).first()
    shares = F.greatest(*(F.col(m) * shards / max(1, total[m] or 0) for m in MEASURES))
    # At most len(MEASURES) * shards / LARGE_SHARE groups can be this large.
    large = rows.groupBy("group").agg(*sums).where(shares >= LARGE_SHARE).select(
        "group", F.when(shares <= 1, 1).otherwise(F.ceil(shares / PIECE_SHARE)).alias("pieces")
    )
    draw = F.pmod(F.xxhash64("group"), F.lit(2**30))
    tier = F.least(F.floor(-F.log2((draw + 1) / 2**30)), F.lit(TIERS - 1))
    bundle = F.concat_ws("-", tier, F.pmod(F.hash("group"), F.lit(BUNDLES_PER_TIER)))
    piece = F.concat_ws("-", "group", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    dealt = rows.join(F.broadcast(large), "group", "left").withColumn(
        "unit", F.when(F.col("pieces").isNull(), bundle).otherwise(piece)
    )
    units = dealt.groupBy("unit").agg(*sums).orderBy("unit").toPandas()
    placed = pd.DataFrame({"unit": units["unit"], "shard": place(units[list(MEASURES)].to_numpy(float), shards)})
    shard_of = docs.sparkSession.createDataFrame(placed, "unit string, shard int")
    found = dealt.join(sized_broadcast(shard_of), "unit").select(
        "doc_id", F.col("bytes").alias("size"), "tokens", "text_crc32", "shard"
    )
    return number_rows(found, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot")
