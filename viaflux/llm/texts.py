"""Helpers for text columns in Arrow batches: bounded slices and hashed words."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PUNCTUATION = ".,;:!?\"'()[]{}<>*_-«»“”„‘’¿¡…|"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def plain_words(words: pa.Array) -> pa.Array:
    """The words in lower case, without punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def string_hashes(strings: pa.StringArray) -> np.ndarray:
    """64-bit hashes of all strings at once: polynomials over their bytes."""
    ends = np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)
    sizes = np.diff(ends, prepend=0)
    if not sizes.any():
        return np.zeros(len(strings), np.uint64)
    first = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset]
    data = np.frombuffer(strings.buffers()[2], np.uint8)[first : first + ends[-1]]
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    terms = BYTE_VALUES[data] * powers[np.arange(len(data)) - np.repeat(ends - sizes, sizes)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return mix(sums[ends] - sums[ends - sizes])


def word_hashes(
    texts: pa.Array, form: Callable[[pa.Array], pa.Array] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words start.

    Words are runs of anything but ASCII white space. ``form`` rewrites the
    words before they are hashed; it sees each distinct word once. A null has no words.
    The second array has one entry more than ``texts``.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = words.flatten()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(flat), 0)
    owner = owner[full.to_numpy(zero_copy_only=False)]
    coded = flat.filter(full).dictionary_encode()
    table = string_hashes(form(coded.dictionary) if form else coded.dictionary)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(owner, minlength=len(texts)), out=starts[1:])
    if not len(owner):
        return np.zeros(0, np.uint64), starts
    return table[coded.indices.to_numpy(zero_copy_only=False)], starts
