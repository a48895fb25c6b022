"""Groups spelling variants: each word with the far more frequent word that is one edit away.

Near words are found with asymmetric q-chunks: a word gives two disjoint
chunks, its halves, and the words it is compared with give their positional
grams. One inserted, deleted or replaced code point leaves at least one half
whole, so joining halves to equal grams finds every pair. An edit behind a
half doesn't move it and one before it moves it by the difference in length,
which is none or one: of all grams, only the one at that place can match.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaflux.llm.texts import slices
from viaflux.workspace import stored

LETTERS = "a-zÀ-ÿ"
HELD_WORDS = 300_000
PIECE = re.compile(rf"(?s).{{1,1000000}}[{LETTERS}]*")


def word_counts(docs: DataFrame, min_length: int = 6, text_column: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_length`` letters occurs in all texts.

    Letters are A to Z, in lower case in the result, and U+00C0 to U+00FF as
    they are. Each task adds up its words before they are shuffled and holds
    at most about ``HELD_WORDS`` of them. Null and empty texts have no words.
    """
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def emptied(held: Counter) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
        held.clear()
        return batch

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column(0):
                lowered = (text.as_py() or b"").lower().decode("utf-8", "replace")
                for piece in PIECE.findall(lowered) if len(lowered) > 1_000_000 else [lowered]:
                    held.update(words.findall(piece))
                    if len(held) > HELD_WORDS:
                        yield emptied(held)
        yield emptied(held)

    counted = docs.select(F.encode(F.col(text_column), "UTF-8").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _halves(size: Column) -> list[Column]:
    """What a word shows at the places of the two halves of a word of ``size`` code points, and its rest."""
    half = F.floor(size / 2).cast("int")
    cut = F.char_length("word") - size + half
    parts = [F.substr("word", F.lit(1), half), F.substr("word", half + 1), F.substr("word", F.lit(1), cut), F.substr("word", cut + 1)]
    return [
        F.struct(size.alias("size"), F.lit(0).alias("place"), parts[0].alias("chunk"), parts[1].alias("rest")),
        F.struct(size.alias("size"), F.lit(1).alias("place"), parts[3].alias("chunk"), parts[2].alias("rest")),
    ]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every two words one edit apart, once in each direction.

    ``words`` holds distinct words and their counts. Of two words, the longer
    one gives the halves. Very common halves are split by the adaptive join.
    """
    size = F.char_length("word")
    chunks = words.select("word", "n", F.inline(F.array(*_halves(size))))
    grams = words.select("word", "n", F.inline(F.array(*_halves(size), *_halves(size + 1)))).select(
        "size", "place", "chunk", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("rest").alias("near_rest")
    )
    # Two words that share both halves' places are taken from the first half only.
    met = chunks.join(grams, ["size", "place", "chunk"]).where(
        ((F.char_length("near") < F.col("size")) | (F.col("near") < F.col("word")))
        & (F.levenshtein("rest", "near_rest", 1) == 1)
        & ((F.col("place") == 0) | ~F.col("near").startswith(F.col("rest")))
    )
    sides = [("word", "n", "near", "near_n"), ("near", "near_n", "word", "n")]
    names = ("word", "n", "near", "near_n")
    return met.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(a) for c, a in zip(side, names)]) for side in sides])))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` leads if its form's form is followed to the end.

    Each round doubles the steps taken. Forms must not lead in a circle.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not ahead.where("moved").isEmpty():
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(
            ahead.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "word-roots",
        )
    return ahead.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5, text_column: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` that occurs ``min_count`` times.

    ``form`` is the most frequent word one edit away (of equals the first in
    code-point order) if it occurs at least ``dominance`` times as often, and
    ``root`` the last form that following forms leads to, or the word itself.
    ``n_near`` counts the words one edit away. Rows are counted as they come,
    repeated ones again; columns besides the text are not read.
    """
    words = stored(word_counts(docs, min_length, text_column).where(F.col("n") >= min_count), "word-counts")
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    ruled = -F.col("best.less") >= dominance * F.col("n")
    judged = stored(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(ruled, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(ruled, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
