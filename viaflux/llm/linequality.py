"""Quality rules that judge lines first and documents by what is left of them.

A line fails for want of punctuation, as navigation or as boilerplate; the
lines that fail are taken out, and a document that loses more than a share of
its characters is rejected. Before that, a document is rejected outright for
having few words or for consisting of repeated word sequences.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_SHARE = 0.5
# A line of at least this many words may be wrapped prose that ends anywhere.
WRAPPED_WORDS = 10

ENDS = re.compile(r"[.!?…:;,。！？；：।؟۔][\"'”’»)\]]*$")
NAVIGATION = re.compile(r"\S\s*[|»›>•·]\s*\S+(?:\s+\S+){0,3}\s*[|»›>•·]|^\s*(?:home|menu|next|previous|login|sign in|search|share)\W*$", re.I)
BOILERPLATE = re.compile(
    r"all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|accept (?:all )?cookies"
    r"|enable javascript|subscribe to our newsletter|click here|lorem ipsum",
    re.I,
)
MARKS = re.compile(r"[!?]{2,}|[#*$%&]{2,}")

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_failed_lines long, lost_chars long, base_failed boolean, kept boolean"
)


def line_fault(line: str) -> str | None:
    """Why a line is taken out: boilerplate, navigation or punctuation; None if it stays."""
    words = line.count(" ") + 1
    if words <= 3 * WRAPPED_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    if NAVIGATION.search(line):
        return "navigation"
    if len(MARKS.findall(line)) * 3 > words or (words < WRAPPED_WORDS and not ENDS.search(line.rstrip())):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a sequence of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= twice
    return int(covered.sum())


def failed_lines(text: str | None) -> list[str]:
    """The lines of a text that are taken out; blank lines stay."""
    return [x for x in (text or "").split("\n") if x.strip(SPACES) and line_fault(x)]


def judge(text: str | None, failed: list[str] | None = None) -> dict:
    """The counts and the verdict of one document; a null is an empty text.

    ``failed`` are its ``failed_lines``, if they are known already.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    failed = failed_lines(text) if failed is None else failed
    repeated = repeated_words(words)
    lost = sum(map(len, failed))
    base = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "n_failed_lines": len(failed),
        "lost_chars": lost,
        "base_failed": base,
        "kept": not base and lost <= MAX_LOST_SHARE * sum(map(len, lines)),
    }


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the counts, ``base_failed`` and ``kept``.

    Null and empty texts have zero counts and are rejected for want of words.
    Ids may be null or repeated; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([judge(t.as_py()) for t in batch.column(1)], schema) if batch.num_rows else None
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *schema.names])

    schema = pa.schema(
        [(name, pa.bool_() if kind == "boolean" else pa.int64()) for name, kind in map(str.split, FIELDS.split(", "))]
    )
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {FIELDS}")


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns and without the lines that fail.

    The other lines of a text stay as they are, blank ones included. Works on whatever columns ``docs`` has, in one pass and without a shuffle.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, texts = [], []
            for text in batch.column(place).to_pylist():
                failed = failed_lines(text)
                kept.append(judge(text, failed)["kept"])
                if kept[-1]:
                    gone = set(failed)
                    texts.append("\n".join(x for x in text.split("\n") if x not in gone) if gone else text)
            field = batch.schema.field(place)
            columns = batch.filter(pa.array(kept, pa.bool_())).columns
            columns[place] = pa.array(texts, field.type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    place = docs.columns.index(text_column)
    return docs.mapInArrow(run, docs.schema)
