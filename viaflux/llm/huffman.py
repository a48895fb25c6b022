"""Files of token ids under one canonical Huffman code, decoded by table.

Code lengths come from the counts of all ids and are limited to 16 bits, so a
single table of 65,536 entries decodes any code. Ids are stored in independent
blocks of whole documents. Every ``STRIDE`` ids a block notes the bit where the
next one starts; a reader decodes all these stretches side by side, or starts
at any of them.
"""

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.llm.texts import slices
from viaflux.llm.tokens import library_encoder, width_of
from viaflux.workspace import stored

MAX_BITS = 16
STRIDE = 256
BLOCK_IDS = 1 << 20
PART_IDS = 1 << 24
BLOCK_SCHEMA = (
    "part long, part_start long, doc_ids array<long>, n_tokens array<long>, bits array<long>, payload binary"
)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, 0 for a count of 0: the best code of at most ``limit`` bits.

    Package-merge (Larmore and Hirschberg, 1990).
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves, packages, levels = counts[used].astype(np.float64), np.zeros(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        merged = merged[order][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    take, bits = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for level in reversed(levels):
        chosen = int(level[:take].sum())
        bits[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[used] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol's code, left-aligned in ``MAX_BITS`` bits, and the decoding table of symbols."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (MAX_BITS - lengths[order].astype(np.int64))
    starts = np.cumsum(spans) - spans
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = starts
    table = np.zeros(1 << MAX_BITS, np.uint32)
    table[: spans.sum()] = np.repeat(order, spans)
    return codes, table


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` and the bit offset of every ``STRIDE``-th id."""
    ends = np.cumsum(lengths[ids], dtype=np.int64)
    if not len(ids):
        return b"", ends
    starts = ends - lengths[ids]
    word, shift = starts >> 5, (starts & 31).astype(np.uint64)
    spread = codes[ids].astype(np.uint64) << (np.uint64(64 - MAX_BITS) - shift)
    # Codes don't overlap, so their sum is their union; doubles hold 32 bits exactly.
    size = int(ends[-1] >> 5) + 2
    words = np.bincount(word, (spread >> np.uint64(32)).astype(np.float64), size)
    words += np.bincount(word + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
    return words.astype(">u4").tobytes(), starts[::STRIDE]


def decode(payload: bytes, bits: np.ndarray, count: int, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``count`` ids; all stretches between checkpoints advance together, one id at a time."""
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    at, found = bits.astype(np.int64), np.zeros((STRIDE, len(bits)), np.uint32)
    for step in range(min(STRIDE, count)):
        live = at[: len(bits) - (step >= (count - 1) % STRIDE + 1)]
        word = live >> 5
        window = (words[word] << np.uint64(32)) | words[np.minimum(word + 1, len(words) - 1)]
        symbols = table[(window >> (np.uint64(64 - MAX_BITS) - (live & 31).astype(np.uint64))) & np.uint64(2**MAX_BITS - 1)]
        found[step, : len(live)] = symbols
        live += lengths[symbols]
    return found.T.reshape(-1)[:count]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts and write them under ``path`` in ascending order of their ids.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each
    document. Null and empty texts have the end id alone. Rows with a null id
    come first, repeated ids next to each other. ``path`` gets the tables
    ``blocks``, ``parts`` (ids in each part) and ``code`` (bits of each id's code).
    """
    width, spark = width_of(tokenizer), docs.sparkSession
    end = np.array([end_id], width).tobytes()

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of every text, and in a last row how often the task has used each id."""
        encoder, total = library_encoder(tokenizer), np.zeros(0, np.int64)
        for batch in slices(batches, "text", 2 << 20):
            ids = [x + end for x in encoder([text or "" for text in batch.column("text").to_pylist()])]
            seen = np.bincount(np.frombuffer(b"".join(ids), width), minlength=len(total))
            seen[: len(total)] += total
            total = seen
            none = pa.nulls(len(ids), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), none, none], columns)
        used = np.flatnonzero(total)
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *(pa.array([x], pa.list_(pa.int64())) for x in (used, total[used]))]
        yield pa.RecordBatch.from_arrays(last, columns)

    columns = ["doc_id", "ids", "used", "uses"]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    written = stored(rows.mapInArrow(tokenize, "doc_id long, ids binary, used array<long>, uses array<long>"), "token-ids")
    texts = written.where("ids is not null").select("doc_id", "ids")
    # One row for each id of the vocabulary at most.
    found = written.where("used is not null").select(F.inline(F.arrays_zip("used", "uses")))
    uses = found.groupBy(F.col("used").alias("id")).agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.zeros(int(uses["id"].max()) + 1 if len(uses) else 1, np.int64)
    counts[uses["id"].to_numpy(np.int64)] = uses["uses"]
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)

    def block(part: int, start: int, rows: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        payload, bits = encode(np.concatenate([ids for _, ids in rows]), lengths, codes)
        sizes = [len(ids) for _, ids in rows]
        columns = [[part], [start], [[key for key, _ in rows]], [sizes], [bits], [payload]]
        kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, held = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            for key, ids in zip(batch.column("doc_id"), batch.column("ids")):
                held.append((key.as_py(), np.frombuffer(ids.as_py(), width)))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield block(part, start, held)
                    start, size, held = start + size, 0, []
        if held:
            yield block(part, start, held)

    names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
    parts = max(1, round(int(counts.sum()) / PART_IDS))
    ordered = texts.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    sizes.groupBy("part").agg(F.sum("ids").alias("ids")).write.parquet(f"{path}/parts")
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id long, bits int").write.parquet(f"{path}/code")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document under ``path``.

    start is the number of ids of all documents before it; the checksum is that
    of the ids as little-endian 32-bit integers, which ``ids`` holds as well.
    """
    code = spark.read.schema("id long, bits int").parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"].to_numpy(np.int64)] = code["bits"]
    _, table = canonical_codes(lengths)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, keys, sizes, bits, payload = (column[row] for column in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = decode(payload.as_py(), bits.values.to_numpy(), int(sizes.sum()), lengths, table).astype("<u4")
                texts = [x.tobytes() for x in np.split(ids, np.cumsum(sizes)[:-1])]
                columns = [
                    keys.values,
                    pa.array(np.full(len(texts), part.as_py())),
                    pa.array(start.as_py() + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array(map(crc32, texts), pa.int64()),
                    pa.array(texts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "within", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    texts = blocks.mapInArrow(unpack, "doc_id long, part long, within long, n_tokens long, ids_crc32 long, ids binary")
    parts = spark.read.schema("part long, ids long").parquet(f"{path}/parts").withColumnRenamed("ids", "size")
    # A part holds millions of ids, so a running sum over parts stays short.
    before = parts.selectExpr("part", "sum(size) over (order by part) - size as before")
    return texts.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
