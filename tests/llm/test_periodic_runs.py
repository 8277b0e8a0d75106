"""Periodic runs against a search by definition."""

import hashlib
import random

import numpy as np
import pytest

from aeroflow.llm import periodic_runs


def runs_by_definition(words):
    """Extend every pair of equal words at every distance; smaller periods of the same stretch win."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def texts_made_up(n=400):
    rng = random.Random(7)
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = [rng.choice("ab c dd é".split(" ")) for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 17, 40]))]
            words += (part * rng.choice([1, 2, 5, 9, 30]))[:rng.randint(1, 300)]
            words += [str(rng.random()) for _ in range(rng.randint(0, 3))]
        yield words


def test_runs_equal_the_definition():
    texts = [*texts_made_up(), ["a"] * 3000, ["a"] * 500 + ["b"] + ["a"] * 500, ["x", "y"] * 3]
    words = np.array([hash(w) for t in texts for w in t], np.int64)
    ends = np.cumsum([len(t) for t in texts])
    start, stop, period = periodic_runs.find_runs(words, ends)
    got = [[] for _ in texts]
    for a, b, q in zip(start.tolist(), stop.tolist(), period.tolist()):
        i = int(np.searchsorted(ends, a, "right"))
        got[i].append((a - int(ends[i]) + len(texts[i]), b - a, q))
    assert got == [runs_by_definition(t) for t in texts]


@pytest.mark.parametrize("b", [1, 2, 8])
def test_block_occurrences_equal_comparison(b):
    numbers = np.random.default_rng(b).integers(0, 2, 500).astype(np.uint64) * np.uint64(periodic_runs.PRIME - 1)
    padded = np.append(numbers, np.zeros(4 * b, np.uint64))
    expected = {(s, d) for s in range(0, 500, 2 * b) for d in range(b, 2 * b)
                if np.array_equal(padded[s:s + b], padded[s + d:s + d + b])}
    assert set(zip(*(x.tolist() for x in periodic_runs.block_occurrences(numbers, b)))) == expected


def test_digests(spark):
    texts = [None, "", " \t\n", "no run here", "a  a\ta a a a b", " ".join(["p q r s"] * 6), " ".join(["p q r s"] * 6)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 9, "x")],
                                 "doc_id long, text string, runs string")  # a column named like a result
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = lambda text: (0, None, None, None, None, sha(""), sha(text))
    expected = {
        0: nothing(""), 1: nothing(""), 2: nothing(""), 3: nothing("no run here"),
        4: (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("a b")), 5: (1, 0, 24, 4, 6000, sha("0,24,4\n"), sha("p q r s")),
        6: (1, 0, 24, 4, 6000, sha("0,24,4\n"), sha("p q r s")), None: (1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("a"))}
    rows = periodic_runs.run_digests(periodic_runs.periodic_runs(docs))
    assert {r["doc_id"]: tuple(r)[1:] for r in rows.collect()} == expected
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
