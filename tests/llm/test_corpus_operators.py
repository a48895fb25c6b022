"""Each corpus operator against a brute-force version, a round trip or held-out accuracy.

All texts are made up for these tests. Input rows include nulls, empty texts,
repeated rows and extra columns named like the operators' own results.
"""

import itertools
import json
import random
import zlib
from base64 import b32encode
from hashlib import sha1

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from viaflux.llm import arc, decontam, huffman, linejoin, linequality, packing, sharding, simhash, toxicity, urlrules
from viaflux.llm.numbering import number_rows
from viaflux.llm.texts import plain_words, string_hashes, word_hashes
from viaflux.llm.tokens import text_encoder
from viaflux.llm.urlrules import UrlRule
from viaflux.workspace import fresh_folder

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("den", "fil", "gor", "hum", "jas", "vek")]
DOCS = "doc_id long, text string, component_id long, shard string, __part string, tokens int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    made = ["\n".join(sentence(rng, 12) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    copies = [made[3], made[3], made[4].replace("den", "fil", 1), made[5] + " " + made[6], made[7].upper()]
    odd = [None, "", " \n\t", "one", "a b \x0b c", "x" * 5000, "word " * 3000]
    rows = list(enumerate([*made, *copies, *odd]))
    return [*rows, rows[0], (None, made[2])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "s", "p", 2) for i, t in texts], DOCS).repartition(4)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    """A byte-level tokenizer of single bytes and two merges, so that the test needs no file."""
    from tokenizers.pre_tokenizers import ByteLevel

    signs = sorted(ByteLevel.alphabet())
    vocab = {sign: i for i, sign in enumerate([*signs, "de", "den"])}
    step = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    model = {"type": "BPE", "vocab": vocab, "merges": [["d", "e"], ["de", "n"]]}
    return json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": step, "model": model})


def empty(docs):
    return docs.where("false")


def test_near_duplicates_equal_brute_force(docs, texts):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    prints = [(i, simhash.fingerprint(t.encode() if t else None)) for i, t in texts]
    least = [i if i is not None else 10**9 for i, _ in prints]
    for _ in prints:
        for a, b in itertools.combinations(range(len(prints)), 2):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                least[a] = least[b] = min(least[a], least[b])
    want = {(i, int(np.uint64(f).astype(np.int64))): c for (i, f), c in zip(prints, least)}
    assert got == want
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_bits():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e f")]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert simhash.fingerprint(b"A b\tC d\n\ne f") == want
    assert simhash.fingerprint(b"a b") == xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_shards_find_links_in_dense_and_sparse_groups():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, 1, np.uint64)
    near = centre ^ (np.uint64(1) << rng.integers(0, 64, (900, 2)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    prints = np.unique(np.concatenate([near, rng.integers(0, 2**63, 900, np.uint64)]))
    links = [simhash.shard_links(prints, block, 1, 4) for block in simhash.BLOCKS]
    left, right = (np.concatenate(x) for x in zip(*links))
    assert (np.bitwise_count(prints[left] ^ prints[right]) <= 16).all()
    least = simhash.smallest_members(np.arange(len(prints)), left, right)
    pairs = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert (least == simhash.smallest_members(np.arange(len(prints)), *pairs)).all()


def make_arc(version: bytes, pages: list[tuple[str, bytes, bytes]]) -> bytes:
    block = version + b" 0 test\n" + b" ".join(arc.FIELDS[version]) + b"\n\n"
    parts = [b"filedesc://t.arc 0.0.0.0 19970101000000 text/plain %d\n" % len(block) + block]
    for url, date, payload in pages:
        body = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
        more = b" 200 - - 0 t.arc" if version == b"2" else b""
        parts.append(url.encode() + b" 10.0.0.1 " + date + b" text/html" + more + b" %d\n" % len(body) + body)
    return b"\n".join(parts) + b"\n"


def test_arc_files_come_back_as_warc(spark):
    pages = [("http://a/x y", b"19970102030405", b"\r\n\r\nWARC/1.1\xff\x00"), ("http://b/", b"19970102030406", b"")]
    late = [("http://c/", b"1998", b"\r\n\r\nWARC/1.1\xff\x00"), ("http://d/", b"19990101000000", b"new\n")]
    gz = zlib.compressobj(wbits=31)
    packed = gz.compress(make_arc(b"2", late)) + gz.flush()
    files = [("1.arc", make_arc(b"1", pages)), ("2.arc.gz", packed), ("empty", None)]
    path = fresh_folder(spark, "warc-test")
    arc.convert(spark.createDataFrame(files, "path string, content binary"), path)
    got = {r.uri: r for r in arc.read_warc(spark, path).collect()}
    for url, _, payload in pages + late:
        assert got[url].payload_digest == b32encode(sha1(payload).digest()).decode()
        assert bytes(got[url].payload) == (b"" if url == "http://c/" else payload)
    assert {u: r.record_type for u, r in got.items() if r.record_type != "response"} == {"http://c/": "revisit"}
    assert got["http://c/"].refers_to_id == got["http://a/x y"].record_id
    assert got["http://c/"].date == "1998-01-01T00:00:00Z"
    sized = {r.uri: (r.payload_bytes, r.payload_digest) for r in arc.with_payload_sizes(arc.read_warc(spark, path)).collect()}
    assert sized == {url: (len(payload), b32encode(sha1(payload).digest()).decode()) for url, _, payload in pages + late}


def test_a_damaged_payload_is_reported(spark):
    path = fresh_folder(spark, "warc-test")
    captures = arc.with_revisits(arc.read_arc(spark.createDataFrame([("1.arc", make_arc(b"1", [("http://a/", b"1997", b"text")]))], "path string, content binary")))
    # Made-up damage: another payload of the same length under the first one's digest.
    arc.write_warc(captures.withColumn("payload", F.encode(F.lit("tent"), "UTF-8")), path)
    with pytest.raises(Exception, match="doesn't match its digest"):
        arc.read_warc(spark, path).collect()


def test_broken_arc_is_reported():
    with pytest.raises(arc.BrokenArchive):
        list(arc.arc_records(make_arc(b"1", [("http://a/", b"1997", b"text")])[:-9], "cut.arc"))


def test_token_files_round_trip(spark, docs, texts, tokenizer):
    path = fresh_folder(spark, "ids-test")
    huffman.write_ids(docs, path, tokenizer, 7)
    rows = huffman.read_ids(spark, path).orderBy(F.col("start")).collect()
    encode = text_encoder(tokenizer)
    want = sorted((-1 if i is None else i, encode([t or ""])[0]) for i, t in texts)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*np.frombuffer(b, "<u2").tolist(), 7] for _, b in want]
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows[:-1])]
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
    huffman.write_ids(empty(docs), f"{path}-none", tokenizer, 7)
    assert huffman.read_ids(spark, f"{path}-none").count() == 0


def test_words_are_encoded_like_whole_texts(texts, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    given = [t for _, t in texts if t] + ["a  b", " lead", "trail ", "x\n y", "\n\nden  ", "l'den 's"]
    want = [whole.encode(t, add_special_tokens=False).ids for t in given]
    assert [np.frombuffer(b, "<u2").tolist() for b in text_encoder(tokenizer)(given)] == want


def test_a_spelled_out_end_mark_is_read_as_the_tokenizer_does(spark, tokenizer):
    from tokenizers import Tokenizer

    definition = json.loads(tokenizer)
    mark = {"id": len(definition["model"]["vocab"]), "content": "<|end|>", "special": True, "normalized": False}
    definition["added_tokens"] = [mark | dict.fromkeys(("single_word", "lstrip", "rstrip"), False)]
    definition = json.dumps(definition)
    texts = ["den <|end|> gor", "den", "<|end|>", ""]
    plain = Tokenizer.from_str(definition)
    want = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert mark["id"] in want[0]
    path = fresh_folder(spark, "ids-test")
    huffman.write_ids(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), path, definition, 7)
    rows = huffman.read_ids(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[*ids, 7] for ids in want]


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 9, 1], [2**i for i in range(30)]])
def test_codes_fit_their_limit_and_decode(counts):
    counts = np.array(counts)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and ((lengths > 0) == (counts > 0)).all()
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3001)
    codes, table = huffman.canonical_codes(lengths)
    payload, bits = huffman.encode(ids, lengths, codes)
    assert (huffman.decode(payload, bits, len(ids), lengths, table) == ids).all()


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = sharding.pack_groups(docs, 4).toPandas()
    assert len(rows) == len(texts)
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.pack_groups(empty(docs), 4).count() == 0
    spread = sharding.place(np.random.default_rng(2).random((4000, 3)), 8)
    assert np.ptp(np.bincount(spread)) < 40


def test_equal_texts_share_a_shard_unless_none_holds_them(spark):
    rng = random.Random(4)
    groups = [(sentence(rng, rng.randint(5, 40)), rng.choice([1, 1, 2, 9, 30])) for _ in range(300)]
    groups.append((sentence(rng, 20), 2000))
    rows = [text for text, copies in groups for _ in range(copies)]
    table = spark.createDataFrame(enumerate(rows), "doc_id long, text string")
    packed = sharding.pack_groups(table, 6).toPandas().sort_values("doc_id")
    assert packed["size"].tolist() == [len(text) for text in rows] and packed["tokens"].tolist() == [len(text.split()) for text in rows]
    shards = packed["shard"].groupby(np.array(rows)).nunique()
    assert shards[groups[-1][0]] > 1 and (shards.drop(groups[-1][0]) == 1).all()
    for measure in (packed["size"], packed["tokens"], packed["size"] * 0 + 1):
        held = measure.groupby(packed["shard"]).sum()
        assert len(held) == 6 and held.max() < 1.1 * held.mean()


def test_trees_of_several_shards_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 200)
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64)) for n in rng.integers(1, 7, 1500)]
    prints = np.unique(np.concatenate([centres, centres ^ np.array(flips, np.uint64)]))
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, doc_id long")
    found = simhash.links(table, 4).toPandas().to_numpy(np.int64).T
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    ids = np.arange(len(prints))
    assert (simhash.smallest_members(ids, *found) == simhash.smallest_members(ids, *near)).all()


def test_numbers_are_gapless_over_many_parts(spark):
    rows = spark.range(1000).withColumn("g", F.when(F.col("id") % 3 == 0, "a").otherwise("b"))
    got = number_rows(rows, ["g"], [F.col("id")], "n", rows_per_part=50).toPandas()
    assert all(sorted(part["n"]) == list(range(len(part))) for _, part in got.groupby("g"))


def test_bucket_lengths_pad_least():
    rng = np.random.default_rng(0)
    for buckets in (1, 2, 3):
        lengths = np.unique(rng.integers(0, 40, 12))
        counts = rng.integers(1, 9, len(lengths))
        padding = lambda ends: sum(k * (min(e for e in ends if e >= n) - n) for n, k in zip(lengths, counts))
        least = min(padding((*ends, 40)) for k in range(buckets) for ends in itertools.combinations(range(4, 40, 4), k))
        assert padding(packing.bucket_lengths(lengths, counts, buckets, 40, 4)) <= least


def test_packing_keeps_every_token_within_the_budget(spark):
    lengths = [(1, 5), (2, 0), (3, None), (4, 250), (None, 7), (1, 5)]
    rows = packing.pack(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), 3, 100, 200, 10).toPandas()
    assert rows["n_tokens"].sum() == 267 and len(rows) == 8
    assert (rows["n_tokens"] <= rows["bucket_tokens"]).all()
    batches = rows.groupby(["bucket_tokens", "batch"])["place"].agg(["size", "max"]).reset_index()
    assert (batches["size"] * batches["bucket_tokens"] <= 200).all() and (batches["max"] + 1 == batches["size"]).all()


def test_listed_and_mined_url_rules(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "bad.com", "/x/")]
    urls = ["http://A.bad.com/x/1?q", "http://bad.com/y", "http://notbad.com/x/", "http://com", "http://s.org/spam/1", None, "x"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labelled = [(f"http://h{i % 7}.net/{'spam' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(60)]
    found = urlrules.judge_urls(pages, rules, spark.createDataFrame(labelled, "url string, label string"), 0.1, 0.9)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {
        0: ("a.bad.com", "/x/1", "bad.com/x/", "block"),
        1: ("bad.com", "/y", "com/", "allow"),
        2: ("notbad.com", "/x/", "com/", "allow"),
        3: ("com", "", None, "allow"),
        4: ("s.org", "/spam/1", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_quality_counts_and_verdicts(docs, texts):
    found = linequality.judge("a b c x a b c\n\na b c x a b c\n#|")
    assert (found["n_words"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (15, 2, 1, 14)
    assert found["word_chars"] == 16 and found["base_failed"]
    rng = random.Random(1)
    clean = "\n".join(sentence(rng, 15) for _ in range(8))
    assert linequality.judge(clean)["kept"]
    assert not linequality.judge("\n".join(" | ".join(rng.choices(WORDS, k=15)) for _ in range(8)))["kept"]
    assert linequality.judge_documents(docs).count() == len(texts)
    kept = linequality.keep_good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)


def test_kept_documents_lose_exactly_the_lines_that_fail(spark):
    rng = random.Random(2)
    good = [sentence(rng, 15) for _ in range(6)]
    # Boilerplate, navigation and symbols made up for this test.
    bad = ["All rights reserved.", "Home | News | Sport | Contact", "menu", "## $$ %%"]
    mixed = "\n".join([bad[0], good[0], "", bad[1], *good[1:4], bad[2], " ", *good[4:], bad[3], bad[0]])
    rows = [(1, mixed, "a"), (2, "\n".join(good), "b"), (3, "\n".join(bad), "c"), (4, None, "d")]
    kept = linequality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, failed string"))
    left = "\n".join([good[0], "", *good[1:4], " ", *good[4:]])
    assert sorted(map(tuple, kept.collect())) == [(1, left, "a"), (2, "\n".join(good), "b")]


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(3)
    lines = [sentence(rng, rng.randint(3, 60)) for _ in range(80)]
    edited = [line.replace(" ", " new ", 1) for line in lines] + lines[:20]
    short = [sentence(rng, rng.randint(1, 4)) for _ in range(15)]
    edited += [*short, *short, *(f" ({line.upper()}\t" for line in short), "---", "---", "- -", "}", "", " "]
    rows = [(i, "\n".join(rng.sample(lines + edited, 9))) for i in range(60)] + [(90, None), (91, ""), (None, lines[0])]
    got = linejoin.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "gone").collect()
    seen, want = [], {}
    for key, text in rows[:60]:
        kept = []
        for line in text.split("\n"):
            words = [w.strip(".(").lower() for w in line.split()]
            tokens = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}
            if not tokens or all(len(tokens & s) < 0.8 * len(tokens | s) - 1e-9 for s in seen):
                kept.append(line)
            seen += [tokens] * bool(tokens)
        want[key] = "\n".join(kept)
    assert {r.doc_id: r.text for r in got} == want | {90: None, 91: "", None: lines[0]}


def test_lines_meet_only_where_they_may_be_alike(spark):
    rng = random.Random(5)
    long, other = sentence(rng, 40), sentence(rng, 40)
    near = f"{long} more"
    # Shares its first shingles with the other line, but is far too short to resemble it.
    part = " ".join(other.split()[:8])
    docs = spark.createDataFrame([(line,) for line in (long, near, other, part, f"{near}\n{other}")], "text string")
    uses = linejoin.token_uses(docs)
    hashes = {int(h) for h in linejoin.text_hashes(pa.array([long, near])).view(np.int64)}
    met = linejoin.prefixes(docs, uses).collect()
    assert {r.line for r in met} == hashes and len({(r.token, r.line) for r in met}) == len(met)
    # Tokens too common for one part are all kept.
    every = linejoin.prefixes(docs, uses, tokens_per_part=1).collect()
    assert set(met) <= set(every) and len(set(every)) == len(every)


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "the first line of one text\nmore", "a"), (1, "quite another line here\nMore!", "b"), (1, "quite another line here\nMore!", "b")]
    got = linejoin.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, line string")).collect()
    texts = sorted(r.text for r in got)
    assert texts[0] == texts[1] and "\n".join(texts[1:]).lower().count("more") == 1 and len(got) == 3
    assert all(text.split("\n")[0] in ("the first line of one text", "quite another line here") for text in texts)
    assert linejoin.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 40) + (" you vile, rotten thing" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.train(table.drop("label"), table.where("doc_id < 600").select("doc_id", "label"))
    scores = toxicity.score(table, weights).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scores]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "vile")], "doc_id long, text string")
    assert all(r.score < 0.5 for r in toxicity.score(odd, weights).collect())
    assert not toxicity.train(table, table.where("false"))[:-1].any()


def test_decontamination_tolerates_substitutions(spark):
    rng = random.Random(6)
    items = [sentence(rng, 30) for _ in range(20)]
    swapped = items[1].split()
    swapped[8] = swapped[17] = "changed"
    texts = ["pre " + items[0].upper(), " ".join(swapped), items[2][:60], sentence(rng, 200), None, "", items[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, items[0], 0)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words, r.n_equal) for r in decontam.contaminated_passages(docs, bench).collect()}
    assert found == {(0, 0): (1, 30, 30), (1, 1): (0, 30, 28), (6, 0): (0, 30, 30)}
    assert decontam.contaminated_passages(docs, bench.where("false")).count() == 0


def test_masks_hit_any_stretch_with_a_fifth_substituted():
    # Longer stretches can be cut into pieces of these lengths, one of which has at most a fifth substituted.
    for length in range(13, 26):
        seeds = [int(mask, 2) << at for mask in decontam.MASKS for at in range(length - len(mask) + 1)]
        for changed in itertools.combinations([1 << i for i in range(length)], length // 5):
            assert any(not seed & sum(changed) for seed in seeds)


def test_short_items_are_found_with_every_allowed_substitution(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(13, 21)}
    texts, want = [], {}
    for n, words in items.items():
        for changed in itertools.chain.from_iterable(itertools.combinations(range(n), k) for k in range(n // 5 + 1)):
            want[len(texts), n] = (2, n, n - len(changed))
            texts.append(" ".join(["some", "text", *("other" if i in changed else w for i, w in enumerate(words)), "more"]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontam.contaminated_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id): (r.start, r.n_words, r.n_equal) for r in found} == want


def test_overlap_is_the_longest_with_a_fifth_substituted():
    rng = np.random.default_rng(7)
    for _ in range(200):
        equal = rng.random(rng.integers(1, 40)) < 0.75
        spans = [(b - a, -a) for a in range(len(equal)) for b in range(a, len(equal) + 1) if 5 * (~equal[a:b]).sum() <= b - a]
        size, start = max(spans)
        got = decontam.overlap(np.where(equal, 1, 2), np.ones(len(equal), int), 0)
        assert got[1] == size and (not size or got == (-start, size, equal[-start : size - start].sum()))


def test_word_hashes_depend_on_the_whole_word_and_nothing_else():
    words = ["a", "b", "ab", "ba", "aa", "", "é", "word", "words", "x" * 3000]
    hashes = string_hashes(pa.array(words))
    assert len(set(hashes.tolist())) == len(words)
    assert string_hashes(pa.array(["skipped", *words, "left"]).slice(1, len(words))).tolist() == hashes.tolist()
    assert string_hashes(pa.array([], pa.string())).tolist() == []
    found, starts = word_hashes(pa.array(["(Word) ab", None, "", "word,"]), plain_words)
    assert starts.tolist() == [0, 2, 2, 2, 3]
    assert found[0] == found[2] == hashes[7]
