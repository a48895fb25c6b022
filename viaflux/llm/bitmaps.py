"""Fixed-size filters of hashes: what is not in them need not be shuffled.

A filter has the same size for any number of hashes. It never misses one that
was put in; the fuller it is, the more others it lets through, which a join
after it sorts out.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
PROBES = 3
STEP = 20


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``2**BITS`` bits of the hashes in the single long column of ``hashes``."""
    value = hashes.columns[0]
    places = [F.shiftrightunsigned(value, probe * STEP).bitwiseAND(F.lit(2**BITS - 1)) for probe in range(PROBES)]
    words = (
        hashes.select(F.explode(F.array(*places)).alias("bit"))
        .groupBy(F.shiftright("bit", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(2 ** (BITS - 5), "<u4")
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype("<u4")
    return bitmap.view(np.uint8)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes (unsigned, 64 bits) that the filter may hold."""
    places = np.arange(len(hashes))
    for probe in range(PROBES):
        bits = (hashes[places] >> np.uint64(probe * STEP)) & np.uint64(2**BITS - 1)
        places = places[(bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return places
