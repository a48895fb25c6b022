"""Token ids of texts with a public tokenizer file, as packed little-endian integers."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viaflux.llm.texts import slices

CACHED_WORDS = 200_000
# How a byte-level vocabulary writes a leading space.
SPACE = "Ġ"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to send to tasks that don't see the driver's disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def width_of(definition: str) -> str:
    """The numpy type that holds every id of the vocabulary."""
    return "<u2" if len(json.loads(definition)["model"]["vocab"]) < 65_000 else "<u4"


def splits_at_spaces(definition: str) -> bool:
    """Whether text before a single space never affects the tokens after it (byte-level BPE)."""
    parts = json.loads(definition)
    step = parts.get("pre_tokenizer") or {}
    return (
        parts["model"]["type"] == "BPE"
        and not parts.get("normalizer")
        and step.get("type") == "ByteLevel"
        and step.get("use_regex", True)
        and not step.get("add_prefix_space")
    )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """A function from whole texts to their packed ids, without special tokens.

    Where the tokenizer allows it, texts are cut before single spaces and each
    distinct word is encoded once. The first ``CACHED_WORDS`` words, among them
    nearly all frequent ones, are remembered; a worker keeps them between tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    width = width_of(definition)

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, width).tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]

    if not splits_at_spaces(definition):
        return whole
    known: dict[str, bytes] = {}
    blank_before_space = re.compile(r"\s ")
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def encode_words(words: list[str]) -> Iterator[bytes]:
        """The ids of each word with a space before it; encoded in long runs and cut at the spaces."""
        runs = ["".join(" " + word for word in words[i : i + 500]) for i in range(0, len(words), 500)]
        for run in tokenizer.encode_batch_fast(runs, add_special_tokens=False):
            ids = np.array(run.ids, width)
            packed, size = ids.tobytes(), ids.itemsize
            cuts = [*(np.flatnonzero(opens_word[ids]) * size).tolist(), len(packed)]
            yield from (packed[start:end] for start, end in zip(cuts, cuts[1:]))

    def by_word(texts: list[str]) -> list[bytes]:
        words = [[text] if blank_before_space.search(text) else text.split(" ") for text in texts]
        new = list(set().union(*(w[1:] for w in words)) - known.keys() - {""})
        known.update(zip(new, encode_words(new), strict=True))
        known[""] = last_space
        heads = whole([w[0] for w in words])
        ids = [head + b"".join(map(known.__getitem__, w[1:])) for head, w in zip(heads, words)]
        for word in new[max(0, CACHED_WORDS - len(known) + len(new)) :]:
            del known[word]
        return ids

    (last_space,) = whole([" "])
    return by_word


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """``text_encoder`` with the tokenizer's own reading of its special tokens.

    A text that spells out an added token, such as an end mark, gets that
    token's id there, as a plain call of the tokenizer gives it.
    """
    encode, width = text_encoder(definition), width_of(definition)
    marks = [token["content"] for token in json.loads(definition).get("added_tokens") or []]
    plain = Tokenizer.from_str(definition)

    def run(texts: list[str]) -> list[bytes]:
        marked = {i for i, text in enumerate(texts) if any(mark in text for mark in marks)}
        ids = encode(["" if i in marked else text for i, text in enumerate(texts)])
        for i in marked:
            ids[i] = np.array(plain.encode(texts[i], add_special_tokens=False).ids, width).tobytes()
        return ids

    return run


def token_counts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_tokens)`` for every row; null and empty texts have no tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = text_encoder(definition), np.dtype(width_of(definition)).itemsize
        for batch in slices(batches, "text", 2 << 20):
            sizes = [len(ids) // width for ids in encoder([text or "" for text in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")
