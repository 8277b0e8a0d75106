"""Runs of periodic text: stretches of words that repeat the same few words at least four times in a row.

Periods are searched by size: at scale ``b``, those from ``b`` to ``2b - 1``
words.  Every run of such a period holds a block of ``b`` words, at a multiple
of ``2b``, that occurs again one period later.  For all blocks and distances at
once, a number-theoretic transform gives the sum of squared differences between
the numbers of the words, in exact integers; it is zero where the block occurs.
Each such distance is then extended to both sides as far as words repeat.

The words of many documents are transformed together; a run never crosses
documents.  Words are equal if their 64-bit hashes are.

NULL and empty texts, and texts of white space only, have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import U64, RollingHash, text_slices

#: Times the period fits into a run at least, and its least length in words.
REPEATS, SHORTEST = 4, 6
#: The transforms' prime: products of two residues fit 64 bits, and it has roots of unity for up to 2**27 words.
PRIME, GENERATOR = 2013265921, 31
_Q = U64(PRIME)
#: Numbers transformed at once.
CHUNK = 1 << 17
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, U64)
    while len(powers) < size // 2:
        powers = np.append(powers, powers * U64(pow(root, len(powers), PRIME)) % _Q)
    return powers


def _less(x: np.ndarray) -> np.ndarray:
    """Residues of values below twice the prime."""
    return np.minimum(x, x - _Q)


def _transform(x: np.ndarray) -> np.ndarray:
    """Transform of every column; the result is in bit-reversed order."""
    half = len(x) // 2
    while half:
        pairs = x.reshape(-1, 2, half, x.shape[1])
        a, b = pairs[:, 0], pairs[:, 1]
        x = np.stack([_less(a + b), (a + (_Q - b)) * _roots(2 * half, False)[:, None] % _Q], axis=1).reshape(x.shape)
        half //= 2
    return x


def _transform_back(x: np.ndarray) -> np.ndarray:
    half = 1
    while half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        a, b = pairs[:, 0], pairs[:, 1] * _roots(2 * half, True)[:, None] % _Q
        x = np.stack([_less(a + b), _less(a + (_Q - b))], axis=1).reshape(x.shape)
        half *= 2
    return x * U64(pow(len(x), -1, PRIME)) % _Q


def block_occurrences(numbers: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the blocks of ``b`` numbers, one every ``2b``, and the distances below ``2b`` at which each occurs again."""
    step = 2 * b
    n_blocks = -(-len(numbers) // step)
    numbers = np.append(numbers, np.zeros((n_blocks + 1) * step - len(numbers), U64)).reshape(-1, step)
    starts, distances = [], []
    together = max(1, CHUNK // step)
    for at in range(0, n_blocks, together):
        end = min(at + together, n_blocks)
        here, following = numbers[at:end], numbers[at + 1:end + 1]
        block = np.ascontiguousarray(here[:, :b].T)
        window = np.concatenate([here[:, b:].T, following[:, :b].T])
        # A block written backwards turns the product of the transforms into its sums of products with the window.
        backwards = np.zeros_like(window)
        backwards[0], backwards[b + 1:] = block[0], block[:0:-1]
        products = _transform_back(_transform(backwards) * _transform(window) % _Q)[:b]
        squares = np.cumsum(window * window % _Q, axis=0)
        squares = squares[b - 1:-1] - np.concatenate([np.zeros_like(squares[:1]), squares[:b - 1]])
        same = (squares + (block * block % _Q).sum(axis=0)) % _Q == products * U64(2) % _Q
        distance, k = np.nonzero(same)
        starts.append((k + at) * step)
        distances.append(distance + b)
    return np.concatenate(starts), np.concatenate(distances)


def _furthest(holds, limit: np.ndarray) -> np.ndarray:
    """The largest value up to ``limit`` for which ``holds``, where it holds for all smaller ones."""
    low, high = np.zeros_like(limit), limit.copy()
    while np.any(low < high):
        middle = (low + high + 1) // 2
        good = holds(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and smallest period of all runs in the word hashes of several texts, in order.

    ``ends`` holds the place behind the last word of each text.
    """
    sizes = np.diff(ends, prepend=0)
    first, last = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    numbers, room = words.view(U64) % _Q, np.repeat(sizes, sizes)
    text = RollingHash(np.arange(len(words)), words.view(U64))
    found = np.zeros((0, 3), np.int64)
    # How far the runs known so far reach that begin at a place or before it.
    reach = np.zeros(len(words), np.int64)
    b = 1
    while len(sizes) and REPEATS * b <= sizes.max():
        places = np.flatnonzero(room >= REPEATS * b)
        at, distance = block_occurrences(numbers[places], b)
        at = places[at]
        # Inside a run of a smaller period, distances are its multiples; a run of their own begins or ends outside.
        new = (at + distance + b <= last[at]) & (reach[at] < at + distance + b)
        at, distance = at[new], distance[new]
        after = _furthest(lambda n: text.of(at, at + n) == text.of(at + distance, at + distance + n), last[at] - at - distance)
        before = _furthest(lambda n: text.of(at - n, at) == text.of(at + distance - n, at + distance), at - first[at])
        runs = np.stack([at - before, at + distance + after, distance], axis=1)
        runs = np.unique(runs[runs[:, 1] - runs[:, 0] >= np.maximum(SHORTEST, REPEATS * distance)], axis=0)
        runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]  # the smallest period of each
        if len(runs):
            found = np.concatenate([found, runs])
            np.maximum.at(reach, runs[:, 0], runs[:, 1])
            reach = np.maximum.accumulate(reach)
        b *= 2
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    return found[:, 0], found[:, 1], found[:, 2]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed`` of every document.

    ``collapsed`` is the text without the words that a run repeats, its words
    joined by single spaces.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]  # at ASCII white space
            ends = np.cumsum([len(t) for t in texts])
            words = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, ends[-1])
            start, stop, period = find_runs(words, ends)
            # How many runs repeat each word.
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, stop, -1)
            repeated = np.cumsum(repeated)
            of = np.searchsorted(ends, start, "right")
            begins = ends - [len(t) for t in texts]
            for i in np.unique(of).tolist():
                texts[i] = [w for w, r in zip(texts[i], repeated[begins[i]:ends[i]].tolist()) if not r]
            runs = pa.StructArray.from_arrays(
                [pa.array(start - begins[of]), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
            offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), runs).cast(RUNS_TYPE),
                 pa.array([b" ".join(t).decode() for t in texts], pa.string())], ["doc_id", "runs", "collapsed"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """The number of runs, the longest one and checksums, from :func:`periodic_runs`."""
    # Of equally long runs the first, then the one of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
