"""Operators written as Spark expressions, against plain Python versions on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from aeroflow.llm import decontamination, mixing, quality_rules, url_filters

ODD_TEXTS = [None, "", " ", "one", "a b c a b c a b c", "x\ny\n\nx\n x\n", "É é # $ *\u3000w", "the end of the line " * 30,
             "word " * 3000, "tab\tand\x0bmore\x0c\r\nlines", "\u00a0 | | <a>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_text_statistics(odd_docs):
    got = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.text_statistics(odd_docs)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_good_texts_pass_the_rules(spark):
    text = " ".join(f"the fox{i} of the wood{i} and a bird{i}." for i in range(20))
    judged = quality_rules.judge(quality_rules.text_statistics(
        spark.createDataFrame([(1, text), (2, text.replace(".", "###"))], "doc_id long, text string")))
    assert {r["doc_id"]: r["kept"] for r in judged.collect()} == {1: True, 2: False}


def _targets(sizes, weights=(5, 2, 1)):
    """Share by weight again and again until no source exceeds three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
    return target


def test_source_targets(spark):
    for sizes in ({"a": 10, "b": 1000, None: 5, "B": 300, "é": 0}, {"a": 7}, {"a": 1, "b": 1, "c": 1000, "d": 50}):
        df = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
        assert got == pytest.approx(_targets(sizes))


def test_mix_is_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[min(i % 10, 2)], "x") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)
    mixed = [(r["document"]["doc_id"], r["document"]["source"], r["size"], r["copies"], r["target"]) for r in mixing.mix(docs).collect()]
    assert sorted(mixed) == sorted(
        (r["document"]["doc_id"], r["document"]["source"], r["size"], r["copies"], r["target"]) for r in mixing.mix(docs).collect())
    for source in "abc":
        own = [m for m in mixed if m[1] == source]
        assert sum(m[2] * m[3] for m in own) == pytest.approx(own[0][4], rel=0.1)
        assert max(m[3] for m in own) <= 3
    repeated = mixing.repeat_documents(mixing.mix(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(m[3] for m in mixed)


def test_mix_of_odd_and_no_documents(odd_docs):
    assert mixing.mix(odd_docs).count() == len(ODD_TEXTS)
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def _passages(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(item)
    return len(hit), len(found), sorted(map(str, found))


def test_benchmark_passages(spark):
    item = " ".join(f"Q{i}" for i in range(25))
    items = [(1, item), (10, "short one"), (2, None), (3, "..."), (4, item), (4, item), (5, "É" * 3)]
    texts = [None, "", "a short ONE here, short one", item.lower(), "x " + " ".join(f"q{i}" for i in range(3, 13)) + " y",
             " ".join(f"q{i}" for i in range(9)), (item + " filler ") * 3, "ÉÉÉ; ééé", "clean words " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], len(r["items"]), r["items"])
           for r in decontamination.find_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        assert got.get(i, (0, 0, [])) == _passages(text, items), text
    assert decontamination.remove_contaminated(docs, benchmark).count() == len(texts) - len(got)
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(25))
    rows = [(None, "x " + item), (None, "clean"), (None, None), (3, item), (3, "clean too"), (4, item), (4, item)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, benchmark = (spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("documents", "benchmark"))
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == ["(3, 'clean too')", "(None, 'clean')", "(None, None)"]
    judged = decontamination.benchmark_passages(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["contaminated"]) for r in judged) == [
        ("3", 2, 0, False), ("3", 25, 25, True), ("4", 25, 25, True), ("4", 25, 25, True),
        ("None", 0, 0, False), ("None", 1, 0, False), ("None", 26, 25, True)]


def test_benchmark_passages_of_whole_table(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()]
    for r in decontamination.benchmark_passages(spark, data_dir).collect():
        n_hit, n_items, found = _passages(texts[r["doc_id"]], items)
        assert (r["n_hit"], r["n_items"], r["contaminated"]) == (n_hit, n_items, n_hit > 0)
        assert r["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_urls(spark):
    cases = {
        "https://A.Example.COM/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/?": ("x.net", "/es/", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, None),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, None), "http://q.org#/en/": ("q.org", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, verdict string")
    got = {r["page_id"]: r for r in url_filters.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_block_their_combination(spark):
    rows = [([".spam", "/buy"], True)] * 20 + [([".spam", "/about"], False)] * 20 + [([".shop", "/buy"], False)] * 20
    rules = url_filters.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean")).collect()
    assert [sorted(r["antecedent"]) for r in rules] == [[".spam", "/buy"]]


def test_rows_without_an_id_draw_on_their_own(spark):
    rows = [(None, s, f"{s} {i}") for s in "abcdef" for i in range(200)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).cache()
    copies = {r[0]: r[1] for r in mixed.groupBy("document.source").agg(F.collect_set("copies")).collect()}
    assert any(len(c) > 1 for c in copies.values())


def test_long_urls_have_few_combinations(spark):
    long = "https://spam.org/" + "/".join(f"s{k}" for k in range(200))
    urls = [long] * 5 + [f"{long[:60 + 20 * k]}/x" for k in range(40)] + [f"https://a.org/{k}" for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (url_filters.HostRule("block", "spam.org", "/"),)
    assert url_filters.judge_urls(pages, rules).filter("verdict = 'block'").count() == 45
    tokens = url_filters._tokens(*url_filters.split_url(F.col("url"))).alias("tokens")
    mined = url_filters.mine_rules(pages.select(tokens, F.col("url").contains("spam").alias("blocked")))
    assert 0 < mined.count() < 45 * 2 ** url_filters.MOST_TOKENS


def test_all_tokens_of_long_urls_take_part(spark):
    # Made up: only together do the last two tokens go with blocked URLs, and ten others do so more clearly.
    long = [f"/a{k}" for k in range(12)] + ["/x", "/y"]
    rows = [(long, True)] * 20 + [(["/x"], False)] * 30 + [(["/y"], False)] * 30
    rules = url_filters.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean")).collect()
    assert {tuple(r["antecedent"]): r["confidence"] for r in rules} == {(t,): 1.0 for t in long[:12]} | {("/x", "/y"): 1.0}


def test_telling_combinations_judge_like_all(spark):
    draw = random.Random(5)
    drawn = ({t for t in "abcdefg" if draw.random() < 0.6} for _ in range(150))
    rows = [(list(t | {"a"} if "b" in t else t), draw.random() < 0.6) for t in drawn]  # b implies a
    labelled = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    every, few = ([(set(r["antecedent"]), r["confidence"]) for r in url_filters.mine_rules(labelled, 0.02, 0.7, most).collect()]
                  for most in (7, 1))
    assert 0 < len(few) < len(every)
    for url in (set(c) for k in range(8) for c in itertools.combinations("abcdefg", k)):
        best = [max((c for items, c in rules if items <= url), default=None) for rules in (every, few)]
        assert best[0] == best[1]
