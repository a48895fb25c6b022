"""Exact nearest neighbours by cosine, from a block matrix join of 8-bit vectors.

Queries and candidates are dealt into blocks; each pair of blocks meets in one
task, which multiplies 8-bit copies of the vectors. The rounding error of each
copy is known, so a product gives the cosine within proven bounds. Only pairs
whose upper bound reaches the k-th best lower bound are computed again from
the original vectors, and heaps merge the best of all blocks.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.workspace import stored

# Rows of a block: few enough to keep all tasks busy on small tables, and at
# most as many as fit into a task's memory.
LEAST_BLOCK_ROWS = 8192
BLOCKS = 64
MAX_BLOCK_BYTES = 64 << 20
QUERY_ROWS = 256
CANDIDATE_ROWS = 4096
# Products of up to 1024 pairs of 8-bit numbers add up exactly in 32-bit floats.
EXACT_DIMENSIONS = 1024
PAIRS_AT_ONCE = 1 << 16


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of rows with an id and a vector of finite numbers that are not all zero."""
    vector = F.col(vector_column)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), finite.alias("finite"))
    return rows.where("vec_id is not null and finite").where(F.exists("vector", lambda x: x != 0)).select("vec_id", "vector")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), len(flat) // max(1, len(vectors)))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies of the unit vectors, the factor of each, and the length of what rounding changed."""
    unit = vectors.astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    factors = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / factors[:, None])
    errors = np.linalg.norm(unit - codes * factors[:, None], axis=1)
    return codes.astype(np.int8), factors, errors


def code_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two 8-bit matrices."""
    total = np.zeros((len(left), len(right)))
    for start in range(0, left.shape[1], EXACT_DIMENSIONS):
        part = slice(start, start + EXACT_DIMENSIONS)
        total += left[:, part].astype(np.float32) @ right[:, part].astype(np.float32).T
    return total


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two matrices, pair by pair.

    Dimensions are added in order, so that equal vectors give equal results wherever they are.
    """
    a, b = (np.ascontiguousarray(side.T, dtype=np.float64) for side in (left, right))
    return (a * b).sum(axis=0) / np.sqrt((a * a).sum(axis=0)) / np.sqrt((b * b).sum(axis=0))


def block_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query's ``k`` nearest of the candidates, as (cosine, -id), the query's own id left out."""
    codes, factors, errors = quantised(candidates)
    for start in range(0, len(queries), QUERY_ROWS):
        part = slice(start, start + QUERY_ROWS)
        own_codes, own_factors, own_errors = quantised(queries[part])
        best: list[list[tuple[float, int]]] = [[] for _ in own_codes]
        least = np.full(len(own_codes), -np.inf)
        for first in range(0, len(candidates), CANDIDATE_ROWS):
            tile = slice(first, first + CANDIDATE_ROWS)
            near = code_products(own_codes, codes[tile]) * own_factors[:, None] * factors[tile]
            slack = own_errors[:, None] + errors[tile] + own_errors[:, None] * errors[tile] + 1e-9
            near[query_ids[part][:, None] == ids[tile]] = -np.inf
            if near.shape[1] >= k:
                sure = np.partition(near - slack, -k, axis=1)[:, -k]
                least = np.maximum(least, sure)
            rows, places = np.nonzero((near + slack >= least[:, None]) & (near > -np.inf))
            for at in range(0, len(rows), PAIRS_AT_ONCE):
                some, where = rows[at : at + PAIRS_AT_ONCE], places[at : at + PAIRS_AT_ONCE] + first
                exact = cosines(queries[part][some], candidates[where])
                # Only the best k of a query's pairs can enter its heap.
                order = np.lexsort((ids[where], -exact, some))
                rank = np.arange(len(order)) - np.searchsorted(some[order], some[order])
                for place in order[rank < k]:
                    heap, found = best[some[place]], (float(exact[place]), -int(ids[where[place]]))
                    if len(heap) < k:
                        heapq.heappush(heap, found)
                    else:
                        heapq.heappushpop(heap, found)
            least = np.maximum(least, [heap[0][0] - 1e-9 if len(heap) == k else -np.inf for heap in best])
        yield from zip(query_ids[part].tolist(), best)


def _dealt(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number of their block in column ``name``, and how many blocks there are."""
    total, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    fitting = MAX_BLOCK_BYTES // (8 * (longest or 1))
    blocks = -(-total // max(1, min(fitting, max(LEAST_BLOCK_ROWS, total // BLOCKS))))
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))), blocks


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` nearest to each query.

    Nearness is the cosine in double precision, of equals the smaller id
    first. A query isn't its own neighbour. Vectors are compared with those of
    the same length; null or zero vectors, those with null or infinite parts
    and rows without an id take no part. Rows equal in id and vector count
    once. Of equal vectors, the ``k + 1`` smallest ids are searched, as no
    others can be among the nearest.
    """
    ids = Window.partitionBy("vector").orderBy("vec_id")
    known = usable_vectors(vectors, id_column, vector_column).withColumn("copy", F.dense_rank().over(ids))
    known = stored(known.where(F.col("copy") <= k + 1).select("vec_id", "vector").distinct(), "candidates")
    asked = stored(usable_vectors(queries, id_column, vector_column).distinct(), "queries")
    (known, known_blocks), (asked, asked_blocks) = _dealt(known, "block"), _dealt(asked, "query_block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [side for table in (left, right) for side in (table["vec_id"].to_numpy(), _matrix(table["vector"]))]
        heaps = block_neighbours(*sides, k) if left.num_rows and right.num_rows else []
        found = [{"query_id": query, "vec_id": -other, "score": score} for query, heap in heaps for score, other in heap]
        return pa.Table.from_pylist(found, pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}))

    # Every block of queries meets every block of candidates.
    keys = [F.size("vector").alias("length"), "query_block", "block"]
    every = lambda blocks: F.explode(F.expr(f"sequence(0L, {max(1, blocks) - 1}L)"))
    left, right = asked.withColumn("block", every(known_blocks)), known.withColumn("query_block", every(asked_blocks))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
