"""Toxicity scores from a sparse linear model, learned with FTRL-proximal.

Features are hashed words, pairs of neighbouring words and pairs with one word
between them. FTRL-proximal (McMahan et al., "Ad click prediction: a view from
the trenches", 2013) gives each feature its own learning rate and, through its
L1 term, leaves weights at zero unless several documents speak for them; what
is left is small enough to send to every task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.llm.texts import plain_words, slices, word_hashes

BITS = 18
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 1.0
EPOCHS = 3
MAX_TRAINING_ROWS = 30_000


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, repeats included, and the text each belongs to."""
    words, starts = word_hashes(texts, plain_words)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    features, owners = [words], [owner]
    for gap, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = owner[:-gap] == owner[gap:]
        features.append(((words[:-gap] * np.uint64(salt)) ^ words[gap:])[same])
        owners.append(owner[:-gap][same])
    mixed = np.concatenate(features) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def learn(rows: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Weights after ``EPOCHS`` passes over ``(label, features)`` rows; the last one is the bias."""
    z, n = np.zeros((2, 2**BITS + 1))
    l1 = np.full(2**BITS + 1, L1)
    l1[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for label, features in rows:
            at = np.append(features, 2**BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error**2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights learned from ``docs (doc_id, text)`` and ``labels (doc_id, label)``.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their id.
    Their features are extracted in parallel and learned in one task, which
    that bound keeps small. Rows with a null id or label are left out; without
    any labelled row the bias says that nothing is toxic.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, owners = hashed_features(batch.column("text"))
            coded = np.unique(owners << BITS | features)
            cuts = np.searchsorted(coded >> BITS, np.arange(1, batch.num_rows))
            parts = np.split((coded & (2**BITS - 1)).astype("<u4"), cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["doc_id", "label", "features"],
            )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        found = learn([(y, np.frombuffer(x, "<u4")) for y, x in zip(rows["label"].to_pylist(), rows["features"].to_pylist())])
        used = np.flatnonzero(found)
        return pa.table({"feature": used, "weight": found[used]})

    chosen = (
        labels.select("doc_id", F.col("label").cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    fitted = (
        rows.mapInArrow(extract, "doc_id long, label double, features binary")
        .groupBy()
        .applyInArrow(fit, "feature long, weight double")
        .toPandas()
    )
    weights = np.zeros(2**BITS + 1, np.float32)
    weights[-1] = 0 if len(fitted) else -20
    weights[fitted["feature"].to_numpy(np.int64)] = fitted["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row; the whole text counts, each feature once.

    Null and empty texts get the score of the bias alone.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, owners = hashed_features(batch.column("text"))
            used = weights[features] != 0
            coded = np.unique(owners[used] << BITS | features[used])
            total = np.bincount(coded >> BITS, weights[coded & (2**BITS - 1)], batch.num_rows) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"]
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
