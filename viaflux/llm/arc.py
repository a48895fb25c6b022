"""Legacy ARC archives converted to WARC 1.1, and a reader for the result.

An ARC file starts with a version block whose last line names the fields of
each record's header line: five in version 1, ten in version 2. A header ends
with the length of the record's content, which is the only way to find the
next one. What WARC asks for and ARC lacks is derived: record ids from the
place in the archive, timestamps from the 14-digit dates, types from the
content, digests from the payload. A payload that an earlier capture already
has is stored as a revisit of it.
"""

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaflux.workspace import stored

FIELDS = {
    b"1": (b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"),
    b"2": (
        *(b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Result-code"),
        *(b"Checksum", b"Location", b"Offset", b"Filename", b"Archive-length"),
    ),
}
RECORDS_PER_FILE = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "record_id string, uri string, date string, ip string, type string, head binary, payload binary, digest string"
RECORDS = (
    "record_id string, record_type string, uri string, date string, payload_digest string, "
    "refers_to_id string, refers_to_uri string, refers_to_date string, head string, payload binary"
)


class BrokenArchive(ValueError):
    """An archive whose header lines or lengths don't fit its content."""


def digest(payload: bytes) -> str:
    """The bare base32 SHA-1 of a payload."""
    return b32encode(sha1(payload).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """The archive without compression; gzip members may follow one another."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; a block without an HTTP header is all payload."""
    if block.startswith(b"HTTP/"):
        ends = [m for m in (re.search(rb"\r?\n\r?\n", block),) if m]
        if ends:
            return block[: ends[0].end()], block[ends[0].end() :]
    return b"", block


def arc_records(content: bytes, path: str) -> Iterator[tuple[int, dict[bytes, bytes], bytes]]:
    """Offset, header fields and content of each record after the version block."""
    fields, at = None, 0
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        # An URL may hold blanks, the other fields can't.
        values = content[at:end].rstrip(b"\r").rsplit(b" ", len(fields or FIELDS[b"1"]) - 1)
        if end < 0 or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise BrokenArchive(f"{path}: no record header at byte {at}")
        block = content[end + 1 : end + 1 + int(values[-1])]
        if fields is None:
            version = block.split(b" ", 1)[0]
            named = tuple(block.split(b"\n")[1].split()) if block.count(b"\n") else ()
            fields = named or FIELDS.get(version)
            if not fields:
                raise BrokenArchive(f"{path}: unknown version {version!r}")
        else:
            yield at, dict(zip(fields, values)), block
        at = end + 1 + len(block)


def warc_date(stamp: bytes) -> str:
    """A 14-digit ARC date in ISO form; missing digits become the earliest time."""
    digits = stamp.decode("ascii", "replace")
    digits = digits + "00000101000000"[len(digits) :]
    return "{}-{}-{}T{}:{}:{}Z".format(digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2)))


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC files given as ``(path, content)``, as Spark's binaryFile reads them.

    Null and empty files have no records. A file that doesn't parse raises
    ``BrokenArchive`` rather than losing what follows the fault.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for at, head, block in arc_records(unpacked(content.as_py() or b""), path):
                    http, payload = split_http(block)
                    rows.append(
                        (
                            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}",
                            head[b"URL"].decode("utf-8", "replace"),
                            warc_date(head[b"Archive-date"]),
                            head[b"IP-address"].decode("ascii", "replace"),
                            head[b"Content-type"].decode("ascii", "replace"),
                            *(http, payload, digest(payload)),
                        )
                    )
                    size += len(block)
                    if size > 4 << 20:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    kinds = {"string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, CAPTURES.split(", "))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return archives.select("path", "content").mapInArrow(run, CAPTURES)


def with_revisits(captures: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``captures`` with the id, uri and date of the earliest capture of the same payload.

    They are null for that capture itself, and for payloads that occur once or
    have fewer than ``min_revisit_bytes`` bytes. Of captures with the same date
    the one with the smallest id counts as the earliest.
    """
    large = F.octet_length("payload") >= min_revisit_bytes
    first = (
        captures.where(large)
        .groupBy("digest")
        .agg(F.min(F.struct("date", "record_id", "uri")).alias("first"), F.count(F.lit(1)).alias("uses"))
        .where("uses > 1")
        .select("digest", "first")
    )
    again = large & (F.col("first.record_id") != F.col("record_id"))
    return captures.join(first.hint("shuffle_hash"), "digest", "left").withColumn("first", F.when(again, F.col("first")))


def write_warc(captures: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a WARC record for each row of ``with_revisits`` to gzip files under ``path``.

    A revisit keeps its HTTP header, whose Content-Length tells the payload's size.
    """
    http = F.octet_length("head") > 0
    revisit = F.col("first").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", F.concat(F.lit("<"), F.col("first.record_id"), F.lit(">"))),
                line("WARC-Refers-To-Target-URI", F.regexp_replace("first.uri", r"[\r\n]", " ")),
                line("WARC-Refers-To-Date", F.col("first.date")),
                line("WARC-Profile", F.lit(PROFILE)),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The writer ends each row with the last of the four characters that close a record.
    record = F.concat(F.encode(head, "UTF-8"), block, F.encode(F.lit("\r\n\r"), "UTF-8")).cast("string")
    writer = captures.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def convert(archives: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write the records of ARC files, given as ``(path, content)``, as WARC files under ``path``."""
    write_warc(with_revisits(read_arc(archives), min_revisit_bytes), path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``; ``head`` is the HTTP header.

    Every payload is hashed again; one that doesn't match its record's digest raises ``BrokenArchive``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content, at = unpacked(content.as_py()), 0
                while at < len(content):
                    end = content.index(b"\r\n\r\n", at) + 4
                    lines = content[at : end - 4].decode("utf-8", "replace").split("\r\n")[1:]
                    named = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
                    at = end + int(named["content-length"])
                    http, payload = split_http(content[end:at])
                    at += 4
                    told = named["warc-payload-digest"].removeprefix("sha1:")
                    if named["warc-type"] != "revisit" and digest(payload) != told:
                        raise BrokenArchive(f"{named['warc-record-id']}: the payload doesn't match its digest")
                    values = [
                        named["warc-record-id"].strip("<>"),
                        named["warc-type"],
                        named.get("warc-target-uri"),
                        named["warc-date"],
                        told,
                        (named.get("warc-refers-to") or "").strip("<>") or None,
                        named.get("warc-refers-to-target-uri"),
                        named.get("warc-refers-to-date"),
                        http.decode("utf-8", "replace"),
                        payload,
                    ]
                    kinds = [pa.string()] * 9 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    names = [field.split()[0] for field in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def with_payload_sizes(records: DataFrame) -> DataFrame:
    """Records as ``read_warc`` gives them, with ``payload_bytes`` in place of ``payload``.

    A revisit has no payload of its own: its size and digest are those of the
    record it refers to, null if that one is missing.
    """
    rows = records.withColumn("payload", F.octet_length("payload").cast("long")).withColumnRenamed("payload", "payload_bytes")
    rows = stored(rows, "warc-records")
    referred = rows.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("payload_bytes").alias("first_bytes"), F.col("payload_digest").alias("first_digest")
    )
    revisit = F.col("record_type") == "revisit"
    return rows.join(referred, "refers_to_id", "left").select(
        *[c for c in rows.columns if not c.startswith("payload")],
        F.when(revisit, F.col("first_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("first_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )
