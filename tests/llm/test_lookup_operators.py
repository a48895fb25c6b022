"""Spelling variants, ranked search and nearest neighbours against brute force.

All texts and vectors are made up for these tests. Input rows include nulls,
empty and very long texts, ties, repeated rows, and extra columns named like
the operators' own results.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from viaflux.llm import neighbours, search, spelling

WORDS = ["harbour", "harbor", "lantern", "lanterns", "lamtern", "château", "chateau", "bridges", "brigdes", "meadow"]
DOCS = "doc_id long, text string, word string, size long, rank int, query long"
ITEMS = "item_id long, text string, rank int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    common = [40, 3, 30, 6, 2, 25, 5, 12, 2, 1]
    made = [" ".join(rng.choices(WORDS, common, k=rng.randint(1, 60))).title() for _ in range(80)]
    odd = [None, "", " .,\n", "É÷× ünder", "x" * 3000 + " meadow", "tail," * 2000 + "lantern", "lantern 7" * 1500]
    rows = list(enumerate([*made, *odd, made[0], made[0]]))
    return [*rows, rows[1], (None, made[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "w", 1, 2, 3) for i, t in texts], DOCS).repartition(3)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_words_equal_brute_force(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(500)}
    got = spelling.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_spelling_variants_equal_brute_force(docs, texts):
    counts = Counter(w for _, t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t or "")) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    got = spelling.spelling_variants(docs).collect()
    assert form and sorted(map(tuple, got), key=lambda r: r[0]) == sorted(
        ((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()), key=lambda r: r[0]
    )
    assert spelling.spelling_variants(docs.where("false")).isEmpty()


def test_forms_are_followed_to_the_end_of_long_chains(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {(r.word, r.root) for r in spelling.last_forms(chain).collect()} == {(f"w{i}", "w21") for i in range(21)}


def test_a_very_long_text_is_counted_in_pieces_without_cutting_words(spark):
    text = "harbour " * 200_000 + "lantern"
    got = spelling.word_counts(spark.createDataFrame([(text,)], "text string")).collect()
    assert {r.word: r.n for r in got} == {"harbour": 200_000, "lantern": 1}


def ranked(texts, items, k: int) -> list[tuple]:
    terms = lambda text: re.findall("[0-9A-Za-z\u0080-\U0010ffff]+", lower(text or ""))
    held = [(i, Counter(terms(t))) for i, t in texts]
    held = [(i, counts, sum(counts.values())) for i, counts in held if counts]
    n_docs, n_terms = len(held), sum(size for *_, size in held)
    holders = Counter(term for _, counts, _ in held for term in counts)
    found = []
    for item in {i for i, _ in items}:
        asked = {term for i, t in items if i == item for term in terms(t)}
        scores = []
        for i, counts, size in held:
            length = 50 + 50 * size * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                * (10**9 * counts[term] // (1000 * counts[term] + 20 * length))
                for term in asked & counts.keys()
            )
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("k", [3, 500])
def test_ranked_search_equals_brute_force(spark, docs, texts, monkeypatch, k):
    monkeypatch.setattr(search, "MAX_QUERY_BYTES", 40)
    items = [(1, "Harbour meadow"), (2, "lantern ünder 7"), (2, "tail"), (3, None), (4, "nothing, of this"), (None, "BRIDGES"), (1, "Harbour meadow")]
    queries = spark.createDataFrame([(i, t, 9) for i, t in items], ITEMS)
    got = [tuple(row) for row in search.ranked_search(docs, queries, k).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(got, key=order) == sorted(ranked(texts, items, k), key=order)
    assert search.ranked_search(docs.where("false"), queries).isEmpty()
    assert search.ranked_search(docs, queries.where("false")).isEmpty()


def test_scores_of_many_terms_and_queries_stay_exact():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 2**16, (3, 2 * search.TERM_TILE + 5))
    rows, terms = np.divmod(np.arange(2 * weights.shape[1]), weights.shape[1])
    values = rng.integers(0, 10**6, len(rows))
    got = search.tile_scores(rows, terms, values, 2, weights.astype(float))
    assert (got == weights @ values.reshape(2, -1).T).all()


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int | None, list[float] | None]]:
    rng = np.random.default_rng(2)
    made = np.float32(rng.normal(size=(300, 12))).tolist()
    near = (np.float32(made[5]) + np.float32(rng.normal(size=(40, 12)) * 1e-4)).tolist()
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [2.0, 1.0], [1e-30] * 12, [1e30] * 12]
    rows = list(enumerate([*made, *near, *odd, *[made[10]] * 30]))
    return [*rows, rows[0], (None, made[1])]


def test_nearest_neighbours_equal_brute_force(spark, vectors, monkeypatch):
    for name, size in {"LEAST_BLOCK_ROWS": 70, "QUERY_ROWS": 8, "CANDIDATE_ROWS": 16, "PAIRS_AT_ONCE": 10}.items():
        monkeypatch.setattr(neighbours, name, size)
    table = spark.createDataFrame([(i, v, 1, 2.0) for i, v in vectors], "vec_id long, embedding array<float>, block int, score double")
    usable = {i: np.float64(v) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    want = []
    for query, own in usable.items():
        if query % 10 == 0:
            near = [(-float(own @ v / np.linalg.norm(own) / np.linalg.norm(v)), i) for i, v in usable.items() if i != query and len(v) == len(own)]
            want += [(query, rank + 1, i) for rank, (_, i) in enumerate(sorted((round(c, 12), i) for c, i in near)[:5])]
    got = neighbours.nearest_neighbours(table.where("vec_id % 10 = 0"), table, k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == sorted(want)
    for r in got:
        a, b = usable[r.query_id], usable[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert neighbours.nearest_neighbours(table.where("false"), table).isEmpty()
    assert neighbours.nearest_neighbours(table, table.where("false")).isEmpty()
