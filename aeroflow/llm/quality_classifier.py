"""A quality classifier that needs no labelled documents.

Simple labellers each flag one sign of a bad text, or abstain.  Expectation
maximisation over the vote patterns of all documents estimates how often each
labeller flags good and bad texts, which gives every pattern a probability of
being bad.  These probabilities are the labels from which a linear model over
hashed character patterns learns, on a bounded sample of documents; the model
then scores every document, also where all labellers abstain.

NULL and empty texts, and texts of white space only, get quality 0.  With no
document to learn from, nothing is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import text_slices, utf8, word_hashes
from aeroflow.session import read_table

#: Documents the linear model learns from, about.
SAMPLE = 8_000
#: Hashed features: one per pattern of three character kinds, and one for repeated words.
FEATURES = 4096
#: A labeller is taken to flag at most this share of good texts.  Without the limit, two labellers that
#: flag the same kind of bad text could pass as the only signs of one.
MOST_FALSE_FLAGS = 0.002
#: Bytes of text looked at together; a task holds some forty times as much.
SLICE = 1 << 20
LABELLERS = ("capitals", "symbols", "exclamations", "table", "repeated_words", "few_short_words")

_KIND = np.arange(256)
_KIND[[*range(65, 91)]], _KIND[[*range(97, 123)]], _KIND[[*range(48, 58)]], _KIND[128:] = 65, 97, 48, 97


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(flags, dtype=np.int64))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, row offsets, and per row the number of words and of words equal to the one before."""
    data, offsets = utf8(batch["text"])
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    words, ends = word_hashes(batch["text"])
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[ends[:-1][ends[:-1] < len(words)]] = False
    return data, offsets, np.diff(ends), _per_row(again, ends)


def votes(batch: pa.RecordBatch) -> np.ndarray:
    """One bit per labeller that flags the text."""
    data, offsets, n_words, again = _texts(batch)
    share = lambda flags, of: _per_row(flags, offsets) / np.maximum(of, 1)
    kinds = _KIND[data]
    capital = kinds == 65
    size = np.diff(offsets)
    space = np.append(32, data[:-1]) <= 32
    # Function words are short in many languages; a text of 20 words or more has some.
    short = (data > 64) & space & np.append(data[3:] <= 44, np.zeros(3, bool))[:len(data)]
    flagged = (
        share(capital, _per_row(kinds == 97, offsets) + _per_row(capital, offsets)) > 0.3,
        share(np.isin(data, np.frombuffer(b"#$%&*<>@^~", np.uint8)), size) > 0.02,
        share(data == 33, size) > 0.02,
        share(data == 124, size) > 0.02,
        again > 0.2 * np.maximum(n_words, 1),
        (n_words >= 20) & (share(short, n_words) < 0.01),
    )
    return sum(f.astype(np.int64) << k for k, f in enumerate(flagged))


def posterior(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern to be bad, and each labeller's flag rates on good and bad texts."""
    flags = (patterns[:, None] >> np.arange(len(LABELLERS))) & 1
    bad = np.where(patterns > 0, 0.9, 0.05)
    rates = np.zeros((2, len(LABELLERS)))
    for _ in range(rounds):
        for k, weight in enumerate((counts * (1 - bad), counts * bad)):
            rates[k] = (weight @ flags + 0.01 + 0.09 * k) / (weight.sum() + 1)
        rates[0] = np.minimum(rates[0], MOST_FALSE_FLAGS)
        prior = (counts @ bad + 1) / (counts.sum() + 2)
        log = [np.log(p) + flags @ np.log(r) + (1 - flags) @ np.log1p(-r) for p, r in zip((1 - prior, prior), rates)]
        bad = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return bad, rates


def _features(data: np.ndarray) -> np.ndarray:
    """Hashed pattern of the three character kinds that end at each byte."""
    kinds = _KIND[data]
    one, two = np.append(10, kinds[:-1])[:len(kinds)], np.append([10, 10], kinds[:-2])[:len(kinds)]
    return ((kinds * 961 + one * 31 + two) * 2654435761 >> 7) % (FEATURES - 1)


def _train(features: np.ndarray, bad: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the constant."""
    x = np.concatenate([features, np.ones((len(features), 1), np.float32)], axis=1)
    weights = momentum = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = weights + k / (k + 3) * momentum
        error = 1 / (1 + np.exp(-x @ ahead)) - bad
        new = ahead - 2.0 * (x.T @ error / len(x) + 1e-5 * ahead)
        weights, momentum = new, new - weights
    return weights


def fit(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray | None:
    """Weights of the linear model, or None without documents."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            yield pa.RecordBatch.from_arrays([pa.array(votes(batch))], ["votes"])

    # At most one row per combination of votes comes back.
    patterns = np.array(docs.select("text").mapInArrow(vote, "votes long").groupBy("votes").count().collect(), np.int64)
    if not len(patterns):
        return None
    bad, _ = posterior(patterns[:, 0], patterns[:, 1])
    label = dict(zip(patterns[:, 0].tolist(), bad.tolist()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            data, offsets, n_words, again = _texts(batch)
            hashed = _features(data)
            rows = [np.append(np.bincount(hashed[a:b], minlength=FEATURES - 1) / max(1, b - a), r / max(1, n))
                    for a, b, n, r in zip(offsets[:-1], offsets[1:], n_words, again)]
            places = [np.flatnonzero(r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.astype("<u2").tobytes() for p in places], pa.binary()),
                 pa.array([np.sqrt(r[p]).astype("<f4").tobytes() for r, p in zip(rows, places)], pa.binary()),
                 pa.array([label[v] for v in votes(batch).tolist()])], ["places", "values", "bad"])

    share = min(1.0, sample / int(patterns[:, 1].sum()))
    # By the row's place, not its content: of equal rows, a share is chosen as of all others.
    chosen = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = (docs.select("text", F.monotonically_increasing_id().alias("row")).filter(chosen | F.lit(share == 1.0))
            .select("text").mapInArrow(describe, "places binary, values binary, bad double")
            .limit(2 * sample).toArrow())
    if not rows.num_rows:
        return None
    places = [np.frombuffer(p, "<u2") for p in rows["places"].to_pylist()]
    # Few of the patterns occur; only those take part.
    used, column = np.unique(np.concatenate(places), return_inverse=True)
    features = np.zeros((len(places), len(used)), np.float32)
    features[np.repeat(np.arange(len(places)), [len(p) for p in places]), column] = np.frombuffer(
        b"".join(rows["values"].to_pylist()), "<f4")
    learned = _train(features, rows["bad"].to_numpy().astype(np.float32))
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[used], weights[-1] = learned[:-1], learned[-1]
    return weights


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with ``quality``, the probability of a good text."""
    if weights is None:
        return docs.withColumn("quality", F.lit(None).cast("double"))
    columns = [f for f in docs.schema if f.name != "quality"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            data, offsets, n_words, again = _texts(batch)
            quality = np.zeros(batch.num_rows)
            hashed = _features(data)
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if n_words[i] or np.any(data[a:b] > 32):
                    x = np.sqrt(np.append(np.bincount(hashed[a:b], minlength=FEATURES - 1) / (b - a),
                                          again[i] / max(1, n_words[i])))
                    quality[i] = 1 / (1 + np.exp(x @ weights[:-1] + weights[-1]))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in columns), pa.array(quality)],
                                             [*(f.name for f in columns), "quality"])

    schema = docs.select(*[f"`{f.name}`" for f in columns]).withColumn("quality", F.lit(0.0)).schema
    return docs.select(*[f"`{f.name}`" for f in columns]).mapInArrow(rate, schema)


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with a quality of at least ``least``, with all their columns."""
    kept = score(docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
                 if "quality" in docs.columns else docs, fit(docs)).filter(F.col("quality") >= least)
    return kept.select("document.*") if "quality" in docs.columns else kept.drop("quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, fit(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
