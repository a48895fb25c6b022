"""Batches of documents of similar length, with the least padding.

Documents are cut into sequences of at most ``max_tokens``. From the histogram
of all sequence lengths, dynamic programming finds the bucket lengths that
need the fewest padding tokens; within a bucket, batches are filled up to a
budget of tokens.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaflux.llm.numbering import number_rows
from viaflux.workspace import stored

MAX_TOKENS = 4096
MULTIPLE = 8
BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int, max_tokens: int, multiple: int) -> list[int]:
    """Bucket lengths, multiples of ``multiple``, that pad the histogram with the fewest tokens."""
    ends = np.arange(0, max_tokens + multiple, multiple).clip(max=max_tokens)
    upto = np.searchsorted(np.sort(lengths), ends, side="right")
    order = np.argsort(lengths)
    rows = np.concatenate([[0], np.cumsum(counts[order])])[upto]
    rows[0] = 0  # Empty sequences are padded like the others.
    # Sequences between two ends cost the upper end each; what they fill of it is the same for any choice.
    cost = ends[None, :] * (rows[None, :] - rows[:, None]).astype(float)
    cost[np.tril_indices(len(ends))] = np.inf
    cost[0, 0] = 0
    best, choices = np.where(ends == 0, 0.0, np.inf), []
    for _ in range(min(buckets, len(ends) - 1)):
        through = best[:, None] + cost
        choices.append(np.argmin(through, axis=0))
        best = np.min(through, axis=0)
    at, found = len(ends) - 1, []
    for choice in reversed(choices):
        if at == 0:
            break
        found.append(int(ends[at]))
        at = int(choice[at])
    used = np.searchsorted(found[::-1], lengths[counts > 0])
    return [found[::-1][i] for i in np.unique(used)]


def pack(
    lengths: DataFrame,
    buckets: int = BUCKETS,
    max_tokens: int = MAX_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
    multiple: int = MULTIPLE,
) -> DataFrame:
    """``(doc_id, piece, n_tokens, bucket_tokens, batch, place)`` for every sequence of every document.

    ``lengths`` has ``doc_id`` and ``n_tokens``. A document longer than
    ``max_tokens`` becomes several pieces, counted from 0, so that no token is
    lost. Batches are counted from 0 in each bucket, places in each batch; a
    batch takes ``batch_tokens`` tokens with padding, or one sequence if that
    is longer. Documents without tokens (or with a null count) form an empty
    sequence in the shortest bucket. Null and repeated ids are packed like any
    other.
    """
    pieces = F.greatest(F.ceil(F.col("n_tokens") / max_tokens), F.lit(1))
    rows = lengths.select(F.col("doc_id"), F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"))
    sequences = rows.select(
        "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), pieces.cast("long") - 1)).alias("piece"), "n_tokens"
    ).withColumn("n_tokens", F.least(F.lit(max_tokens), F.col("n_tokens") - F.col("piece") * max_tokens))
    sequences = stored(sequences, "sequences")
    # One row for each length up to max_tokens, whatever the number of documents.
    histogram = sequences.groupBy("n_tokens").count().toPandas()
    ends = bucket_lengths(
        histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets, max_tokens, multiple
    )
    bucket = F.coalesce(*(F.when(F.col("n_tokens") <= end, end) for end in ends), F.lit(max_tokens))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    numbered = number_rows(
        sequences.withColumn("bucket_tokens", bucket), ["bucket_tokens"], [F.col("doc_id"), F.col("piece")], "number"
    )
    return numbered.select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket_tokens",
        F.floor(F.col("number") / capacity).alias("batch"),
        F.pmod("number", capacity).alias("place"),
    )
