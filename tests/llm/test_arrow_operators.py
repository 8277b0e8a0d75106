"""Operators with Arrow tasks: exact versions in plain Python, round trips and held-out quality."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeroflow.llm import (
    components, pseudo_likelihood, quality_classifier, repeated_text, similarity_join, token_counts, token_files)

TEXTS = [None, "", " ", "a  b", " lead", "trail ", "a\n b", "don't 'll", "x<|endoftext|> y", "é\u3000ü \u00a0 z", "12 3,4",
         "aaaa" * 2000, "the quick brown fox " * 50, "the quick brown fox " * 50]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected_ids(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, quality string")


def test_token_counts(odd_docs, tokenizer_file, expected_ids):
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"])
           for r in token_counts.count_tokens(odd_docs, tokenizer_file).collect()}
    assert got == {i: (len((t or "").encode()), len(e), len(e) > 512) for i, (t, e) in enumerate(zip(TEXTS, expected_ids))}


def test_token_files_round_trip(spark, odd_docs, tokenizer_file, expected_ids):
    start = 0
    rows = token_files.token_file_digests(spark, odd_docs.repartition(3), tokenizer_file).orderBy("doc_id").collect()
    for r, ids in zip(rows, expected_ids, strict=True):
        ids = [*ids, token_files.END_ID]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_file_digests(spark, odd_docs.limit(0), tokenizer_file).count() == 0


def test_reader_fetches_single_frames_and_notices_damage(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 100)
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    lengths = np.array([30, 250, 60, 40, 1])
    ids = np.arange(lengths.sum(), dtype=np.uint32)
    writer.add(np.arange(5), lengths, ids)
    writer.close()
    reader = token_files.TokenFileReader(pa.BufferReader(out.getvalue()))
    [(rows, found)] = reader.frames(np.array([3]))
    assert rows.tolist() == [2, 3] and found.tolist() == ids[280:380].tolist()
    broken = bytearray(out.getvalue())
    broken[20] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(pa.BufferReader(bytes(broken))).frames())


def test_repeated_text(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    texts = [None, "", "x" * 99, "z" + "x" * 99, "z" + "x" * 99, "a" * 500, "ab" * 200 + "a" * 150, "é" * 120, base, base[500:900],
             base[:700] + "!" + base[700:1400], "the cat " * 60, base[2000:] + base[:150], "qé" + "é" * 60]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                covered[p:p + 100] = True
            seen.add(data[p:p + 100])
        kept = bytes(c for c, gone in zip(data, covered) if not gone)
        expected[i] = (len(data), len(data) - len(kept), int((covered[1:] < covered[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
           for r in repeated_text.remove_repeats(docs).collect()}
    assert got == expected
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_first_of_repeated_rows_keeps_its_text(spark):
    rng = random.Random(11)
    text, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    rows = [(7, text), (7, text), (7, other), (9, text + "end"), (2, "short"), (2, "short")]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == sorted(
        [(7, text), (7, ""), (7, other), (9, "end"), (2, "short"), (2, "short")])


def test_repeated_text_in_rows_without_an_id(spark):
    rng = random.Random(12)
    text, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    rows = [(None, text), (None, other), (None, other), (None, None), (2**63 - 1, text), (-5, "short")]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in got) == sorted(
        [("None", ""), ("None", other), ("None", ""), ("None", ""), (str(2**63 - 1), text), ("-5", "short")])


def test_crowded_buckets_give_the_same_repeats(spark):
    rng = random.Random(5)
    line = "".join(rng.choice("abcdefgh ") for _ in range(120))
    rows = [(i, f"{rng.random()}{rng.random()}" + line + f"{rng.random()}" * 4) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    usual = {tuple(r) for r in repeated_text.remove_repeats(docs).collect()}
    assert sum(r[2] >= 120 for r in usual) == 59
    for limits in ((3, 10_000), (10_000, 5), (3, 5)):
        assert {tuple(r) for r in repeated_text.remove_repeats(docs, *limits).collect()} == usual


def test_few_rows_are_sent_for_a_string_in_many_documents(spark, monkeypatch):
    sent, sort_buckets = [], repeated_text._sort_buckets

    def count_rows(pieces):
        sent.append(pieces.filter("NOT late").groupBy("key").count().agg({"count": "max"}).first()[0])
        return sort_buckets(pieces)

    monkeypatch.setattr(repeated_text, "_sort_buckets", count_rows)
    rng = random.Random(6)
    line = "".join(rng.choice("abcdefgh ") for _ in range(160))
    docs = spark.createDataFrame([(i, f"{rng.random()}" * 6 + line + f"{rng.random()}" * 6) for i in range(400)],
                                 "doc_id long, text string").repartition(2)
    got = repeated_text.remove_repeats(docs, 3, 5).collect()
    assert sum(r["n_removed"] >= 160 for r in got) == 399
    assert sent[0] <= 16


def test_similarity_join(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "One, two!", "one"]
    for _ in range(12):
        own = [rng.choice(words) for _ in range(200)]
        for edits in (0, 0, 1, 2, 4, 6, 12):
            copy = list(own)
            for p in rng.sample(range(200), edits):
                copy[p] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = similarity_join.shingle_sets(pa.array(texts))
    names = [s.tobytes() for s in sets]
    similar = lambda a, b: len(a) and len(b) and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    to = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                x, y = to[i], to[j]
                to = [min(x, y) if t in (x, y) else t for t in to]
    got = {r["doc_id"]: r for r in similarity_join.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, s in enumerate(sets):
        others = {names[j] for j in range(len(texts)) if names[j] != names[i] and similar(s, sets[j])}
        assert (got[i]["class_id"], got[i]["n_links"]) == (to[i], len(others)), i
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.near_duplicates(empty).count() == 0


def test_one_document_of_a_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [("x", 3, text), ("y", 3, text), ("x", 5, text + " end"), ("x", 8, None), ("x", 8, None), ("x", 9, "other"),
            ("x", None, "no id"), ("x", None, "no id")]
    docs = spark.createDataFrame(rows, "n string, doc_id long, text string")
    kept = similarity_join.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "8", "9", "None", "None"]


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40) if i % 10] + [(100, 5), (7, 7), (3, 2)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: (i - 1) // 10 * 10 + 1 for i in range(1, 41)}, 100: 1}


def test_classifier_agrees_with_held_out_labels(spark, mid_dir):
    scored = quality_classifier.document_quality(spark, mid_dir).join(
        spark.read.parquet(f"{mid_dir}/labels.parquet").withColumnRenamed("quality", "good"), "doc_id").collect()
    assert np.mean([r["kept"] == (r["good"] == 1) for r in scored]) > 0.95


def test_classifier_on_odd_documents(odd_docs):
    assert quality_classifier.good_documents(odd_docs).columns == odd_docs.columns
    assert quality_classifier.good_documents(odd_docs.limit(0)).count() == 0


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    rng = random.Random(1)
    line = "red fox runs over green hill while blue bird sings near old mill".split()
    texts = [" ".join(line * rng.randint(20, 40)) for _ in range(300)]
    shuffled = " ".join(rng.sample(line * 20, len(line) * 20))
    docs = spark.createDataFrame([*enumerate(texts), (1000, shuffled), (1001, None), (1002, "")], "doc_id long, text string").coalesce(1)
    frequent, uses = pseudo_likelihood.corpus_vocabulary(docs)
    net = pseudo_likelihood.train(docs, frequent, pseudo_likelihood.start_network(uses))
    got = {r["doc_id"]: r for r in pseudo_likelihood.score(docs, frequent, net).collect()}
    assert got[1000]["per_word"] < min(got[i]["per_word"] for i in range(300)) - 0.5
    assert got[1001]["per_word"] is None and got[1002]["log_likelihood"] == 0


def test_probabilities_of_all_words_sum_to_one(spark):
    texts = [f"w{i}" for i in range(3000)] + [f"w{i}" for i in range(0, 3000, 3)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    frequent, uses = pseudo_likelihood.corpus_vocabulary(docs)
    got = {r["doc_id"]: r["log_likelihood"]
           for r in pseudo_likelihood.score(docs, frequent, pseudo_likelihood.start_network(uses)).collect()}
    assert sum(np.exp(got[i]) for i in range(3000)) == pytest.approx(1, abs=1e-3)
    assert got[0] == pytest.approx(got[3000])


def test_crowded_buckets_lose_no_link(spark):
    """Texts that share a passage, and a group of near copies, both far beyond the size of a crowded bucket."""
    rng = random.Random(11)
    word = lambda: f"w{rng.getrandbits(40)}"
    passage = [word() for _ in range(60)]
    texts = [" ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)]) for _ in range(2000)]
    original = [word() for _ in range(200)]
    for _ in range(2000):
        copy = list(original)
        for p in rng.sample(range(200), rng.randint(0, 6)):
            copy[p] = word()
        texts.append(" ".join(copy))
    sets = similarity_join.shingle_sets(pa.array(texts))
    shingles, columns = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.flatnonzero(np.bincount(columns) > 1)  # shingles of a single text are in no intersection
    has = np.zeros((len(sets), len(common)), np.float32)
    place = np.full(len(shingles), -1)
    place[common] = np.arange(len(common))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    has[rows[place[columns] >= 0], place[columns][place[columns] >= 0]] = 1
    shared, size = has @ has.T, np.array([len(s) for s in sets])
    similar = shared >= 0.8 * (size[:, None] + size - shared) - 1e-6
    # Texts with the same set count once.
    names = np.unique([hash(s.tobytes()) for s in sets], return_index=True, return_inverse=True)
    expected = similar[:, names[1]].sum(axis=1) - similar[np.arange(len(sets)), names[1][names[2]]]
    got = {r["doc_id"]: r["n_links"] for r in similarity_join.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    found = np.array([got[i] for i in range(len(texts))])
    assert not found[:2000].any() and (found <= expected).all()
    assert found.sum() >= 0.9999 * expected.sum()
    buckets = similarity_join._buckets(similarity_join._sketches(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.8, 0.9999).withColumnRenamed("doc_id", "text"))
    assert buckets.count() <= 40 * len(texts)


def test_equal_good_rows_stay(spark):
    text = "The weather was fine and we went for a walk in the park, where it is quiet in the morning."
    docs = spark.range(100_000).select((F.col("id") * 0).alias("doc_id"), F.lit(text).alias("text"))
    assert quality_classifier.good_documents(docs).count() == 100_000
