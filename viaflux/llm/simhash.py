"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Fingerprints are 64 bits wide. Two that differ in at most ``max_bits`` bits
differ in at most ``max_bits // 3`` bits of one of three blocks of bits, and
that small distance is what a vantage-point tree prunes well. For each block a
tree, fitted on a bounded sample, cuts all fingerprints into shards: inside or
outside a radius around a vantage point. By the triangle inequality only a
fingerprint within the search distance of the boundary can have a partner on
the other side, so just those are copied across it. Each shard is searched on
its own in the same way and answers with links that span its groups, never
with all pairs of a group.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viaflux.llm.components import connected_components
from viaflux.workspace import stored

BLOCKS = (0x3FFFFF, 0x1FFFFF << 22, 0x1FFFFF << 43)
SHARD_ROWS = 16_384
SAMPLE_PER_SHARD = 32
MAX_DEPTH = 13
LEAF_ROWS = 256


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text: the majority of each bit over the hashes of its shingles.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; without words the result is 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 16_384):
        part = hashes[start : start + 16_384].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.encode(F.col(text_column), "UTF-8").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def fit_tree(sample: np.ndarray, block: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a tree of ``depth`` levels, in heap order.

    Each node takes a fingerprint of the sample and the median distance to the
    rest. A node whose part of the sample is used up sends everything inside.
    """
    vantage, radius = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 64, np.int64)
    parts = {0: sample}
    for node in range(len(vantage)):
        part = parts.pop(node, sample[:0])
        if len(part) < 4:
            continue
        vantage[node] = part[len(part) // 2]
        far = np.bitwise_count((part ^ vantage[node]) & np.uint64(block)).astype(np.int64)
        radius[node] = np.median(far)
        parts[2 * node + 1], parts[2 * node + 2] = part[far <= radius[node]], part[far > radius[node]]
    return vantage, radius


def route(prints: np.ndarray, block: int, tree: tuple[np.ndarray, np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards; a row within ``reach`` inside a boundary also goes outside."""
    vantage, radius = tree
    rows, nodes = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    for _ in range(len(vantage).bit_length()):
        far = np.bitwise_count((prints[rows] ^ vantage[nodes]) & np.uint64(block)).astype(np.int64)
        inside = far <= radius[nodes]
        across = inside & (far > radius[nodes] - reach)
        rows, nodes = (
            np.concatenate([rows, rows[across]]),
            np.concatenate([2 * nodes + 2 - inside, 2 * nodes[across] + 2]),
        )
    return rows, nodes


def _dense_links(prints: np.ndarray, rows: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span the groups of rows too close together to be cut apart.

    Grows one group at a time and takes its members out of the search, so a
    large group costs about one comparison a member and gives one link each.
    """
    while len(rows):
        first, frontier, rows = rows[0], rows[:1], rows[1:]
        while len(frontier) and len(rows):
            probes, frontier = frontier[:64], frontier[64:]
            for probe in probes:
                near = np.bitwise_count(prints[rows] ^ prints[probe]) <= max_bits
                if near.any():
                    found, rows = rows[near], rows[~near]
                    frontier = np.concatenate([frontier, found])
                    yield found, np.full(len(found), first)


def shard_links(prints: np.ndarray, block: int, reach: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one shard that differ in at most ``max_bits`` bits.

    Cuts the shard around vantage points as long as that separates rows, then
    compares what is left; the links join every group of the shard.
    """
    left, right, stack, turn = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.arange(len(prints))], 0
    while stack:
        rows, turn = stack.pop(), turn + 1
        if len(rows) <= LEAF_ROWS:
            near = np.bitwise_count(prints[rows][:, None] ^ prints[rows][None, :]) <= max_bits
            i, j = np.nonzero(np.triu(near, 1))
            left.append(rows[j])
            right.append(rows[i])
            continue
        far = np.bitwise_count((prints[rows] ^ prints[rows[turn % len(rows)]]) & np.uint64(block)).astype(np.int64)
        radius = int(np.median(far))
        inside, outside = rows[far <= radius], rows[far > radius - reach]
        if max(len(inside), len(outside)) > 0.9 * len(rows):
            for found, first in _dense_links(prints, rows, max_bits):
                left.append(found)
                right.append(first)
        else:
            stack += [inside, outside]
    return np.concatenate(left), np.concatenate(right)


def smallest_members(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row the smallest of ``ids`` that links lead to."""
    least = ids.copy()
    while len(left):
        low = np.minimum(least[left], least[right])
        if (low == least[left]).all() and (low == least[right]).all():
            break
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
    return least


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(doc_id, other)`` that join all ``(fingerprint, doc_id)`` rows at most ``max_bits`` apart.

    Fingerprints must be distinct. The trees are fitted on at most
    ``2**MAX_DEPTH * SAMPLE_PER_SHARD`` fingerprints; every row is searched.
    """
    reach = max_bits // len(BLOCKS)
    count = prints.count()
    depth = min(MAX_DEPTH, max(0, -(-count // SHARD_ROWS) - 1).bit_length())
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(2**depth * SAMPLE_PER_SHARD).select("fingerprint").toPandas()
    sampled = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    trees = [fit_tree(sampled, block, depth) for block in BLOCKS]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (block, tree) in enumerate(zip(BLOCKS, trees)):
                rows, shards = route(values, block, tree, reach)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), number)), pa.array(shards), *taken.columns],
                    ["block", "shard", "fingerprint", "doc_id"],
                )

    def search(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        ids = shard["doc_id"].to_numpy()
        left, right = shard_links(values, BLOCKS[shard["block"][0].as_py()], reach, max_bits)
        least = smallest_members(ids, left, right)
        linked = least != ids
        return pa.table({"doc_id": ids[linked], "other": least[linked]})

    dealt = prints.select("fingerprint", "doc_id").mapInArrow(deal, "block long, shard long, fingerprint long, doc_id long")
    return dealt.groupBy("block", "shard").applyInArrow(search, "doc_id long, other long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    component_id is the smallest id that can be reached over fingerprints at
    most ``max_bits`` apart, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Repeated rows stay repeated.
    A row without an id gets the component of its fingerprint, or null if no
    row with an id shares it. Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    known = firsts.where("first is not null").select("fingerprint", F.col("first").alias("doc_id"))
    classes = connected_components(links(known, max_bits))
    named = firsts.join(classes, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
