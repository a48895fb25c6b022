"""Connected components of a graph given by its links, for graphs of any size.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014): every node hands its
neighbours the smallest id it knows of, until each component is a star around
its smallest member. Minima are combined before the shuffle, so a node with
very many links does not gather them in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.workspace import fresh_folder


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step: link each node's larger (or smaller) neighbours to its smallest one."""
    turned = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if large:
        turned = turned.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = turned.groupBy("node").agg(F.min("other").alias("least"))
    joined = turned.join(least.withColumn("least", F.least("node", "least")), "node")
    if large:
        stars = joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        stars = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return stars.where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component is the smallest node id.

    ``links`` has two integer columns, one link per row, in either direction;
    loops and links with a null are ignored. Each round is written to the
    shared folder, so that no lineage builds up and a lost executor costs one
    round at most.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    before, turn = None, 0
    while True:
        stars.write.parquet(f"{folder}/{turn}")
        stars = spark.read.schema("high long, low long").parquet(f"{folder}/{turn}")
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        stars = _star(_star(stars, large=True), large=False)
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.unionByName(centres)
