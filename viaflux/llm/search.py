"""Ranks documents for each of a set of queries by weighted term frequencies, exactly.

Documents keep only the terms that queries ask for. Each task then turns them
into dense tiles of term impacts and multiplies these with tiles of the
queries' term weights. All factors are whole numbers; a tile spans so few
terms that its sums stay below 2^53, where floating-point numbers are exact,
and tiles are added up as integers. Equal scores are therefore equal, and the
best documents of every tile are merged without losing any to ties.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaflux.llm.texts import slices
from viaflux.workspace import stored

# Runs of ASCII letters and digits and of everything beyond ASCII are terms; A-Z count as a-z.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)

QUERY_TILE = 256
DOCUMENT_TILE = 1024
# Weights stay below 2^16 and impacts below 2^20, so that 2^17 products add up exactly.
TERM_TILE = 4096
MAX_QUERY_BYTES = 1 << 20


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a binary array of UTF-8 texts, and the row that each comes from."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    folded = FOLDED[np.frombuffer(b"".join(texts.drop_null().to_pylist()), np.uint8)]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(folded))
    terms = pc.ascii_split_whitespace(plain)
    flat = terms.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), owner[full.to_numpy(zero_copy_only=False)]


def query_terms(queries: pa.Table) -> tuple[pd.DataFrame, list[int | None]]:
    """``(query, term)``, each once, and the item id of each query; rows with one id are one query."""
    terms, owner = split_terms(queries["text"].combine_chunks())
    items = queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    asked = pd.DataFrame({"query": items.indices.to_numpy()[owner], "term": terms.to_pandas()})
    return asked.drop_duplicates(), items.dictionary.to_pylist()


def asked_terms(docs: DataFrame, vocabulary: pa.Array, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, size, terms, counts)`` of every document with terms: how many, and those in ``vocabulary`` by number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, owner = split_terms(batch.column(1))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            places = pc.index_in(terms, vocabulary)
            asked = places.is_valid().to_numpy(zero_copy_only=False)
            keys = owner[asked] * len(vocabulary) + places.drop_null().to_numpy()
            keys, counts = np.unique(keys, return_counts=True)
            rows = np.flatnonzero(sizes)
            offsets = pa.array(np.searchsorted(keys, np.append(rows, batch.num_rows) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(sizes[rows]),
                    pa.ListArray.from_arrays(offsets, pa.array(keys % max(1, len(vocabulary)), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts)),
                ],
                ["doc_id", "size", "terms", "counts"],
            )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.encode(F.col(text_column), "UTF-8").alias("text"))
    return texts.mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<long>")


def impacts(counts: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term adds to a document's score before it is weighted, for documents of ``sizes`` terms."""
    lengths = 50 + 50 * sizes * n_docs // n_terms
    return 10**9 * counts // (1000 * counts + 20 * lengths)


class BestOf:
    """The ``k`` best documents of each query among all that were added; equal scores by the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.least = np.ones(n_queries, np.int64)
        self.kept = [np.zeros(0, np.int64)] * 3

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores, queries by documents."""
        queries, places = np.nonzero(scores >= self.least[:, None])
        found = (queries, scores[queries, places], ids[places])
        queries, scores, ids = (np.concatenate(pair) for pair in zip(self.kept, found))
        order = np.lexsort((ids, -scores, queries))
        queries, scores, ids = queries[order], scores[order], ids[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        self.least[queries[rank == self.k - 1]] = scores[rank == self.k - 1]
        self.kept = [column[rank < self.k] for column in (queries, scores, ids)]


def tile_scores(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int, weights: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows of ``weights``) for ``n_rows`` documents with the given term impacts."""
    total = np.zeros((len(weights), n_rows), np.int64)
    for start in range(0, weights.shape[1], TERM_TILE):
        tile = weights[:, start : start + TERM_TILE]
        inside = (terms >= start) & (terms < start + tile.shape[1])
        dense = np.zeros((tile.shape[1], n_rows))
        dense[terms[inside] - start, rows[inside]] = values[inside]
        total += (tile @ dense).astype(np.int64)
    return total


def best_documents(asked: DataFrame, wanted: pd.DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(query, score, doc_id)``: each task's ``k`` best documents for every query.

    ``wanted`` holds (query, place, weight): the weight of each query's terms by their number.
    """
    n_queries = int(wanted["query"].max()) + 1
    tiles = []
    for start in range(0, n_queries, QUERY_TILE):
        part = wanted[wanted["query"].between(start, start + QUERY_TILE - 1)]
        places, columns = np.unique(part["place"], return_inverse=True)
        tiles.append((start, min(QUERY_TILE, n_queries - start), places, (part["query"].to_numpy() - start, columns), part["weight"].to_numpy()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestOf(size, k) for _, size, *_ in tiles]
        matrices = []
        for _, size, places, cells, weights in tiles:
            matrix = np.zeros((size, len(places)))
            matrix[cells] = weights
            matrices.append(matrix)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENT_TILE):
                tile = batch.slice(start, DOCUMENT_TILE)
                ids, sizes = (tile.column(i).to_numpy() for i in (0, 1))
                rows = np.repeat(np.arange(tile.num_rows), pc.list_value_length(tile.column(2)).to_numpy())
                terms, counts = (tile.column(i).flatten().to_numpy() for i in (2, 3))
                values = impacts(counts, sizes[rows], n_docs, n_terms)
                for held, matrix, (_, _, places, *_) in zip(best, matrices, tiles):
                    columns = np.minimum(np.searchsorted(places, terms), len(places) - 1)
                    known = places[columns] == terms
                    held.add(tile_scores(rows[known], columns[known], values[known], tile.num_rows, matrix), ids)
        for held, (start, *_) in zip(best, tiles):
            queries, scores, ids = held.kept
            yield pa.RecordBatch.from_arrays([pa.array(queries + start), pa.array(scores), pa.array(ids)], ["query", "score", "doc_id"])

    return asked.where("doc_id is not null").select("doc_id", "size", "terms", "counts").mapInArrow(run, "query long, score long, doc_id long")


def _search_part(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame | None:
    """The ranked documents of queries that fit into every task, or None if they hold no term."""
    wanted, items = query_terms(queries)
    if wanted.empty:
        return None
    spark = docs.sparkSession
    wanted["place"], vocabulary = pd.factorize(wanted["term"])
    asked = stored(asked_terms(docs, pa.array(vocabulary, pa.large_string())), "asked-terms")
    n_docs, n_terms = asked.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n_docs:
        return None
    # At most one row for each term of the queries.
    held = asked.select(F.explode("terms").alias("place")).groupBy("place").count().toPandas()
    holders = np.zeros(len(vocabulary), np.int64)
    holders[held["place"].to_numpy(np.int64)] = held["count"].to_numpy(np.int64)
    wanted["weight"] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)[wanted["place"]]
    found = best_documents(asked, wanted[["query", "place", "weight"]], n_docs, n_terms, k)
    best = [F.col("score").desc(), F.col("doc_id")]
    # First within 64 parts, so that no task sorts what all others found for a query.
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each of ``queries`` (item_id, text).

    Only documents that share a term with the query are ranked, equal scores
    by ascending doc_id. Queries with equal ids, null included, are one query
    with the terms of all. Documents without an id count towards the
    statistics but are not returned; repeated ones are ranked each for
    itself. Texts that are null or empty have no terms. Queries of more than
    ``MAX_QUERY_BYTES`` of text are searched in several passes over ``docs``.
    """
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // MAX_QUERY_BYTES)
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        chosen = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        found = _search_part(docs, chosen.toArrow(), k)
        result = result if found is None else result.unionByName(found)
    return result
