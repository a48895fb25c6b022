"""Repeated lines across documents, found by an exact set-similarity join.

A line's tokens are its five-word shingles. In the order of their rarity, two
lines with a Jaccard similarity of ``SIMILARITY`` share one of their first few
tokens (prefix filter), so only lines that meet at such a token are compared,
and only if their lengths and the token's positions still allow the
similarity. Every line is first compared with the earliest line at each of its
tokens, and only a line that fails there goes on to later ones: a large group
of near copies costs about one comparison a line, not one for each pair.

A line too short for a shingle has all its words as its single token. Such
lines are alike only if they are equal in words, so they need no join: they
are grouped by a hash of their words, as longer lines are by one of their text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viaflux.llm.bitmaps import hash_filter, may_hold
from viaflux.llm.texts import PUNCTUATION, plain_words, slices, word_hashes
from viaflux.operators.joins import sized_broadcast
from viaflux.workspace import stored

SIMILARITY = 0.8
# Of the tokens of two similar lines, counted together, each line has at least this share in common with the other.
SHARE = SIMILARITY / (1 + SIMILARITY)
SHINGLE_WORDS = 5
RARITY_BITS = 16
TOKENS_PER_PART = 2_000_000
# Matches lines of at least SHINGLE_WORDS words without reading on or going back.
ENOUGH_WORDS = rf"\A[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{SHINGLE_WORDS - 1}}}[^\x20\x09-\x0D]"
PLACE = ["doc_id", "text_hash", "line_no"]


def line_hash(text: Column) -> Column:
    """A hash that lines share if they repeat each other: of the text, or of a short line's plain words.

    Short lines of nothing but punctuation have no words to compare and go by their text.
    """
    words = F.transform(F.split(F.btrim(text, F.lit(" \t\n\v\f\r")), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    plain = F.lower(F.array_join(words, " "))
    short = F.when(F.btrim(plain) == "", text).otherwise(plain)
    return F.xxhash64(F.when(text.rlike(ENOUGH_WORDS), text).otherwise(short))


def distinct_lines(texts: pa.Array) -> pa.Array:
    """The distinct lines of ``texts``."""
    return pc.unique(pc.drop_null(pc.split_pattern(texts, "\n").flatten()))


def text_hashes(lines: pa.Array) -> np.ndarray:
    """What ``line_hash`` gives for lines that have shingles."""
    return np.fromiter((xxh64_intdigest(x, 42) for x in lines.cast(pa.binary()).to_pylist()), np.uint64, len(lines))


def line_tokens(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``lines``, and the number of the line that each belongs to."""
    words, starts = word_hashes(lines, plain_words)
    owner = np.repeat(np.arange(len(lines)), np.diff(starts))
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(count, np.uint64)
    for shift in range(SHINGLE_WORDS):
        mixed = (mixed ^ words[shift : shift + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    whole = owner[:count] == owner[SHINGLE_WORDS - 1 :] if count else np.zeros(0, bool)
    return mixed[whole] >> np.uint64(32), owner[:count][whole]


def token_uses(docs: DataFrame) -> np.ndarray:
    """How often tokens occur in all of ``docs``, summed over those that share a ``RARITY_BITS`` hash.

    Any order of tokens keeps the join exact; this one only has to put very
    common tokens last, which a table of fixed size does.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in slices(batches, "text"):
            tokens, _ = line_tokens(distinct_lines(batch.column("text")))
            total += np.bincount((tokens & np.uint64((1 << RARITY_BITS) - 1)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "uses"])

    found = docs.select("text").mapInArrow(run, "token long, uses long").groupBy("token").agg(F.sum("uses")).toPandas()
    uses = np.zeros(1 << RARITY_BITS, np.int64)
    uses[found.iloc[:, 0].to_numpy(np.int64)] = found.iloc[:, 1]
    return uses


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; on large arrays much faster than ``np.unique``, which hashes them."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]


def prefixes(docs: DataFrame, uses: np.ndarray, tokens_per_part: int = TOKENS_PER_PART) -> DataFrame:
    """``(token, line, size, place)``: each line's prefix in the order of rarity, as far as lines meet there.

    Tokens are dealt into parts of about ``tokens_per_part`` uses. A part drops
    the tokens of a single line, and those of two lines whose lengths and the
    token's positions rule out the similarity. Tokens that may have more uses
    than that are dealt by line instead and all kept, so that no part outgrows its task.
    """
    rarity = (8 * np.log2(uses + 1)).clip(max=255).astype(np.uint64)
    common = uses > tokens_per_part
    parts = int(uses.sum()) // tokens_per_part + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = distinct_lines(batch.column("text"))
            keys = text_hashes(lines)
            tokens, owner = line_tokens(lines)
            rare = rarity[tokens & np.uint64((1 << RARITY_BITS) - 1)]
            ordered = sorted_distinct(owner.astype(np.uint64) << np.uint64(40) | rare << np.uint64(32) | tokens)
            owner = (ordered >> np.uint64(40)).astype(np.int64)
            sizes = np.bincount(owner, minlength=len(keys))
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            size = sizes[owner]
            first = place < size - np.ceil(SIMILARITY * size - 1e-9) + 1
            token, line = ordered[first] & np.uint64((1 << 40) - 1), keys[owner[first]]
            spread = common[token & np.uint64((1 << RARITY_BITS) - 1)]
            part = np.where(spread, line % np.uint64(parts) + np.uint64(parts), token % np.uint64(parts)).astype(np.int32)
            by_part = np.argsort(part, kind="stable")
            used, starts = np.unique(part[by_part], return_index=True)
            ends = pa.array([*starts, len(part)], pa.int32())
            columns = [token.view(np.int64), line.view(np.int64), size[first].astype(np.int32), place[first].astype(np.int32)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(c[by_part])) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(used), *lists], ["part", *names])

    def shared(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = pd.DataFrame({name: pc.list_flatten(rows[name]).to_numpy() for name in names})
        if part[0].as_py() >= parts:
            return pa.Table.from_pandas(found.drop_duplicates(["token", "line"]), preserve_index=False)
        found = found[found.duplicated("token", keep=False)].drop_duplicates(["token", "line"]).sort_values("token")
        starts = np.flatnonzero(~found.duplicated("token"))
        lines = np.diff(starts, append=len(found))
        size, rest = found["size"].to_numpy(), (found["size"] - found["place"]).to_numpy()
        useful, one = lines > 1, starts[lines == 2]
        useful[lines == 2] = np.minimum(rest[one], rest[one + 1]) >= np.ceil((size[one] + size[one + 1]) * SHARE - 1e-9)
        return pa.Table.from_pandas(found[np.repeat(useful, lines)], preserve_index=False)

    names = ["token", "line", "size", "place"]
    dealt = docs.select("text").mapInArrow(run, "part int, token array<long>, line array<long>, size array<int>, place array<int>")
    return dealt.groupBy("part").applyInArrow(shared, "token long, line long, size int, place int")


def tokens_of_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(line, tokens)`` for the lines of ``docs`` whose hash is in ``lines``, and perhaps a few others."""
    allowed = hash_filter(lines)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines = distinct_lines(batch.column("text"))
            keys = text_hashes(lines)
            chosen = may_hold(allowed, keys)
            keys = keys[chosen]
            tokens, owner = line_tokens(lines.take(pa.array(chosen)))
            ordered = sorted_distinct(owner.astype(np.uint64) << np.uint64(32) | tokens)
            ends = np.searchsorted(ordered >> np.uint64(32), np.arange(len(keys) + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ordered.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), lists], ["line", "tokens"])

    return docs.select("text").mapInArrow(run, "line long, tokens array<int>").dropDuplicates(["line"])


def similar_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``(line, earlier)`` for every line that resembles a line which first occurs before it.

    ``firsts`` has the first place of every line hash.
    """
    by_token = Window.partitionBy("token")
    meeting = (
        prefixes(docs, token_uses(docs))
        .join(firsts, "line")
        .withColumn("rank", F.row_number().over(by_token.orderBy(*PLACE)) - 1)
    )
    meeting = stored(meeting, "meeting-lines")
    tokens = stored(tokens_of_lines(docs, meeting.select("line").distinct()), "line-tokens")
    common = F.size(F.array_intersect("a", "b"))
    found, open_lines, low, high = None, meeting.where("rank > 0"), 0, 1
    while True:
        earlier = meeting.where((F.col("rank") >= low) & (F.col("rank") < high)).select(
            "token", *(F.col(c).alias(f"earlier_{c}") for c in ("line", "size", "place", "rank"))
        )
        needed = F.ceil((F.col("size") + F.col("earlier_size")) * SHARE - 1e-9)
        rest = F.least(F.col("size") - F.col("place"), F.col("earlier_size") - F.col("earlier_place"))
        pairs = (
            open_lines.join(earlier, "token")
            .where((F.col("earlier_rank") < F.col("rank")) & (F.least("size", "earlier_size") >= needed) & (rest >= needed))
            .select("line", "earlier_line")
            .distinct()
        )
        # Few pairs are sent to the tokens; otherwise both sides are shuffled.
        pairs = sized_broadcast(stored(pairs, "line-pairs"))
        left = tokens.join(pairs, "line").withColumnRenamed("tokens", "a")
        right = tokens.withColumnsRenamed({"line": "earlier_line", "tokens": "b"}).join(pairs, "earlier_line")
        alike = (
            left.join(right, ["line", "earlier_line"])
            .where(common >= SIMILARITY * (F.size("a") + F.size("b") - common) - 1e-9)
            .groupBy("line")
            .agg(F.min("earlier_line").alias("earlier"))
        )
        alike = stored(alike, "similar-lines")
        found = alike if found is None else found.unionByName(alike)
        open_lines = stored(open_lines.where(F.col("rank") > high).join(alike, "line", "left_anti"), "open-lines")
        if open_lines.isEmpty():
            return found
        low, high = high, 4 * high


def removed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line_no)`` of every line that repeats or resembles an earlier one.

    Lines are ordered by doc_id, the hash of their text and their number in it,
    from 0. Lines with fewer than five words resemble each other if they differ
    only in case and in punctuation around words. Blank lines are never removed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    lines = lines.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    lines = stored(lines.select(*PLACE, line_hash(F.col("text")).alias("line")), "lines")
    firsts = stored(lines.groupBy("line").agg(F.min(F.struct(*PLACE)).alias("first")).select("line", "first.*"), "first-lines")
    similar = similar_lines(docs, firsts).select("line").distinct().withColumn("similar", F.lit(True))
    fate = firsts.join(similar, "line", "left").select("line", "similar", F.struct(*PLACE).alias("first"))
    again = F.struct(*PLACE) != F.col("first")
    return lines.join(fate, "line").where(again | F.col("similar").isNotNull()).select(*PLACE).distinct()


def drop_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` with all its columns, and ``text`` without the lines that repeat or resemble earlier ones.

    ``count`` names a further column for the number of lines taken out. Null
    texts stay null, and documents without a doc_id stay as they are. Rows that
    share doc_id and text count as one document; rows that share only the
    doc_id are documents of their own. A document may be left with an empty
    text; it is not dropped.
    """
    gone = removed_lines(docs).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("__gone"))
    gone = gone.withColumnsRenamed({"doc_id": "__doc", "text_hash": "__hash"})
    same = (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__hash"))
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("__gone", place))
    rows = docs.join(gone, same, "left").withColumn(
        "text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    )
    taken: list[Column] = [F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias(count)] if count else []
    return rows.select(*docs.columns, *taken)
