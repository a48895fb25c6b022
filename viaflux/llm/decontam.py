"""Benchmark passages in training documents, found with spaced seeds.

A seed hashes six words under a fixed mask that skips positions, so a changed
word breaks few seeds. The three masks are chosen so that any stretch of 13 or
more words with at most a fifth of them substituted hits at least once. Documents keep only seeds
that a fixed-size filter of the benchmark's seeds lets through; those are
joined with the benchmark, and the words around each hit are compared.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from viaflux.llm.bitmaps import hash_filter, may_hold
from viaflux.llm.texts import plain_words, slices, word_hashes
from viaflux.workspace import stored

MASKS = ("1110111", "11001001011", "11010001101")
MIN_WORDS = 13
MAX_SUBSTITUTED = 0.2


def seeds(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of the texts and the positions of their first words."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, mask in enumerate(MASKS):
        count = len(words) - len(mask) + 1
        if count <= 0:
            continue
        mixed = np.full(count, number + 1, np.uint64)
        for shift, kept in enumerate(mask):
            if kept == "1":
                mixed = (mixed ^ words[shift : shift + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
        whole = np.flatnonzero(owner[:count] == owner[len(mask) - 1 :])
        found.append(mixed[whole])
        places.append(whole)
    return np.concatenate(found), np.concatenate(places)


def _with_seeds(rows: DataFrame, key: str, allowed: np.ndarray | None = None) -> DataFrame:
    """Words and seeds of each text; with ``allowed`` only seeds in the filter and texts that have any."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, starts = word_hashes(batch.column("text"), plain_words)
            found, places = seeds(words, np.repeat(np.arange(batch.num_rows), np.diff(starts)))
            if allowed is not None:
                hit = may_hold(allowed, found)
                found, places = found[hit], places[hit]
            order = np.argsort(places, kind="stable")
            found, places = found[order], places[order]
            ends = np.searchsorted(places, starts)
            for row in np.flatnonzero(np.diff(ends)) if allowed is not None else range(batch.num_rows):
                part = slice(ends[row], ends[row + 1])
                yield pa.RecordBatch.from_pydict(
                    {
                        key: batch.column(key).slice(row, 1),
                        "words": [words[starts[row] : starts[row + 1]].view(np.int64)],
                        "places": [places[part] - starts[row]],
                        "seeds": [found[part].view(np.int64)],
                    }
                )

    return rows.mapInArrow(run, f"{key} long, words array<long>, places array<long>, seeds array<long>")


def overlap(document: np.ndarray, passage: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest find when the passage starts at ``shift``.

    An equal word adds 1 and a substituted one takes off 4, so that a stretch
    has at most a fifth substituted if its sum is not negative. The earliest
    of equally long ones is returned.
    """
    low, high = max(0, shift), min(len(document), shift + len(passage))
    if high <= low:
        return 0, 0, 0
    equal = document[low:high] == passage[low - shift : high - shift]
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 1, -round(1 / MAX_SUBSTITUTED - 1)))])
    # For each end the first start with no higher sum; the lowest sums so far never rise.
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int(np.argmax(np.arange(len(gain)) - starts))
    start = int(starts[end])
    return low + start, end - start, int(equal[start:end].sum())


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, item_id, start, n_words, n_equal)`` for each benchmark item found in a document.

    docs has ``doc_id`` and ``text``, benchmark ``item_id`` and ``text``; other
    columns are not read. A find is a stretch of at least ``min_words`` words
    of which at most a fifth are substituted; start is its first word in the
    document. Of several finds of an item in a document the longest is
    returned, the earliest among equals. Case and punctuation around words do
    not count. Null, empty and shorter texts on either side match nothing;
    rows without an id are left out, repeated rows are reported once.
    """
    clean = lambda rows, key: rows.select(F.col(key).cast("long").alias(key), "text").where(F.col(key).isNotNull())
    items = stored(_with_seeds(clean(benchmark, "item_id"), "item_id"), "benchmark-seeds")
    item_seeds = items.select("item_id", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select(
        "item_id", F.col("s.places").alias("item_place"), F.col("s.seeds").alias("seed")
    )
    allowed = hash_filter(item_seeds.select("seed"))
    hits = stored(_with_seeds(clean(docs, "doc_id"), "doc_id", allowed), "document-seeds")
    hits = hits.withColumn("row", F.xxhash64("doc_id", "words"))
    shifts = (
        hits.select("row", F.explode(F.arrays_zip("places", "seeds")).alias("s"))
        .select("row", F.col("s.places").alias("place"), F.col("s.seeds").alias("seed"))
        .join(item_seeds, "seed")
        .select("row", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )

    @pandas_udf("start long, n_words long, n_equal long")
    def compare(document, passage, shift):
        import pandas as pd

        return pd.DataFrame(map(overlap, document, passage, shift), columns=["start", "n_words", "n_equal"])

    texts = hits.select("row", "doc_id", F.col("words").alias("document")).dropDuplicates(["row"])
    passages = items.select("item_id", F.col("words").alias("passage")).dropDuplicates(["item_id", "passage"])
    found = (
        shifts.join(texts, "row")
        .join(passages, "item_id")
        .select("doc_id", "item_id", compare("document", "passage", "shift").alias("m"))
        .where(F.col("m.n_words") >= min_words)
    )
    best = F.max_by("m", F.struct("m.n_words", -F.col("m.start"))).alias("m")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "m.*")
