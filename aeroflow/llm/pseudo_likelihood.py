"""Scoring documents by masked pseudo-likelihood under a small bidirectional network.

The network predicts every word from the ``REACH`` words on both sides of it.
The sum of the log-probabilities of a document's words is its score; per word
it compares documents of any length.

The vocabulary is every word of the corpus.  The network predicts entries: one
for each of the most frequent words, and a few that all others share.  A word
of a shared entry has the probability of the entry times the word's share of the
entry's uses in the whole corpus; these counts stay a distributed table.  An entry is predicted
in two halves, its group of ``SIDE`` entries and then its place in the group,
so probabilities over the vocabulary sum to one at a small part of the cost.
Every task trains a copy of the network on all texts it holds, and the average
of the copies, weighted by words, scores the corpus.

NULL and empty texts have no words, a score of 0 and no score per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import U64, mix, text_slices, word_hashes
from aeroflow.session import fresh_dir, read_table

#: The network has SIDE * SIDE entries, the last OTHERS of which stand for all less frequent words.
SIDE, OTHERS = 32, 64
WIDTH = 16
REACH = 4
STEP_WORDS = 2048

Network = dict[str, np.ndarray]


def count_words(docs: DataFrame) -> DataFrame:
    """Hash of every ``word`` of all documents and how often it occurs (``n``), as a stored table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=32 << 20):
            words, n = np.unique(word_hashes(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    folder = fresh_dir(docs.sparkSession, "word-counts")
    (docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.mode("overwrite").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def corpus_vocabulary(docs: DataFrame, counts: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, and how often each entry of the network occurs in all documents."""
    counts = count_words(docs) if counts is None else counts
    most = SIDE * SIDE - OTHERS
    top = counts.orderBy(F.desc("n"), "word").limit(most + 1).collect()
    frequent = np.array([r["word"] for r in top[:most]], np.int64).view(U64)
    uses = np.ones(SIDE * SIDE)
    uses[:len(frequent)] += [r["n"] for r in top[:most]]
    # Less frequent words spread evenly over their entries; what the next one counts is a fair start.
    uses[most:] += top[most]["n"] if len(top) > most else 0
    return frequent, uses


def start_network(uses: np.ndarray, seed: int = 1) -> Network:
    """A network that predicts word frequencies whatever the context."""
    rng = np.random.default_rng(seed)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    table = uses.reshape(SIDE, SIDE)
    net = {"left": small(SIDE * SIDE + 1, WIDTH), "right": small(SIDE * SIDE + 1, WIDTH), "shift": np.zeros(WIDTH),
           "group": small(WIDTH, SIDE), "group_bias": np.log(table.sum(1)), "of_group": small(SIDE, WIDTH),
           "place": small(WIDTH, SIDE), "place_bias": np.log(table)}
    return {k: v.astype(np.float32) for k, v in net.items()}


def entries(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary entries of all texts with ``REACH`` gaps around each text, and the start of every text."""
    words, ends = word_hashes(column)
    order = np.argsort(frequent)
    found = np.full(len(words), -1)
    if len(frequent):
        near = np.minimum(np.searchsorted(frequent[order], words), len(frequent) - 1)
        found = np.where(frequent[order][near] == words, order[near], -1)
    other = SIDE * SIDE - OTHERS + (mix(words) % U64(OTHERS)).astype(np.int64)
    starts = ends + REACH * (np.arange(len(ends)) + 1)
    out = np.full(int(ends[-1]) + REACH * (len(ends) + 1), SIDE * SIDE)
    out[np.arange(len(words)) + np.repeat(starts[:-1] - ends[:-1], np.diff(ends))] = np.where(found < 0, other, found)
    return out, starts


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _predict(net: Network, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Context, word halves and predictions for all but the outer ``REACH`` entries of ``seen``."""
    n = len(seen) - 2 * REACH
    left, right = net["left"][seen], net["right"][seen]
    context = np.tanh(net["shift"] + sum(left[REACH - k:REACH - k + n] + right[REACH + k:REACH + k + n]
                                         for k in range(1, REACH + 1)))
    word = np.minimum(seen[REACH:REACH + n], SIDE * SIDE - 1)
    group, place = word // SIDE, word % SIDE
    inner = context + net["of_group"][group]
    return (context, inner, group, place, _softmax(context @ net["group"] + net["group_bias"]),
            _softmax(inner @ net["place"] + net["place_bias"][group]))


def log_probabilities(net: Network, seen: np.ndarray) -> np.ndarray:
    """Log-probability of every entry given both sides; gaps and the outer entries count 0."""
    out = np.zeros(len(seen))
    for at in range(REACH, len(seen) - REACH, STEP_WORDS):
        part = seen[at - REACH:at + STEP_WORDS + REACH]
        _, _, group, place, groups, places = _predict(net, part)
        rows = np.arange(len(group))
        out[at:at + len(rows)] = np.log(groups[rows, group] + 1e-12) + np.log(places[rows, place] + 1e-12)
    out[seen == SIDE * SIDE] = 0
    return out


def _gradient(net: Network, seen: np.ndarray) -> Network:
    context, inner, group, place, groups, places = _predict(net, seen)
    real = seen[REACH:-REACH] < SIDE * SIDE
    rows = np.arange(len(group))
    groups[rows, group] -= 1
    places[rows, place] -= 1
    share = (real / max(1, real.sum())).astype(np.float32)[:, None]
    groups, places = groups * share, places * share
    to_inner = places @ net["place"].T
    to_sum = (groups @ net["group"].T + to_inner) * (1 - context**2)
    spread = {"left": np.zeros((len(seen), WIDTH), np.float32), "right": np.zeros((len(seen), WIDTH), np.float32)}
    n = len(group)
    for k in range(1, REACH + 1):
        spread["left"][REACH - k:REACH - k + n] += to_sum
        spread["right"][REACH + k:REACH + k + n] += to_sum
    by = lambda index, values, size: np.stack(
        [np.bincount(index, values[:, c], size) for c in range(values.shape[1])], 1).astype(np.float32)
    return {"left": by(seen, spread["left"], SIDE * SIDE + 1), "right": by(seen, spread["right"], SIDE * SIDE + 1),
            "shift": to_sum.sum(0), "group": context.T @ groups, "group_bias": groups.sum(0),
            "of_group": by(group, to_inner, SIDE), "place": inner.T @ places, "place_bias": by(group, places, SIDE)}


class Trainer:
    """Adam steps on one copy of the network."""

    def __init__(self, net: Network, rate: float = 0.01):
        self.net = {k: v.copy() for k, v in net.items()}
        self.words = self._steps = 0
        self._rate = rate
        self._mean = {k: np.zeros_like(v) for k, v in net.items()}
        self._square = {k: np.zeros_like(v) for k, v in net.items()}

    def learn(self, seen: np.ndarray) -> None:
        for at in range(REACH, len(seen) - REACH, STEP_WORDS):
            part = seen[at - REACH:at + STEP_WORDS + REACH]
            self._steps += 1
            self.words += int((part < SIDE * SIDE).sum())
            rate = self._rate / (1 + self._steps / 200) ** 0.5
            for k, g in _gradient(self.net, part).items():
                self._mean[k] += 0.1 * (g - self._mean[k])
                self._square[k] += 0.01 * (g * g - self._square[k])
                self.net[k] -= rate * (self._mean[k] / (1 - 0.9**self._steps)) / (
                    np.sqrt(self._square[k] / (1 - 0.99**self._steps)) + 1e-8)


def train(docs: DataFrame, frequent: np.ndarray, net: Network) -> Network:
    """The average of the networks that the tasks train on all their texts."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(net)
        for batch in text_slices(batches):
            trainer.learn(entries(batch["text"], frequent)[0])
        if trainer.words:
            flat = np.concatenate([v.ravel() for v in trainer.net.values()]).astype(np.float64) * trainer.words
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(
                np.full(len(flat), trainer.words))], ["place", "value", "words"])

    # One row per weight comes back, however many tasks took part.
    rows = (docs.select("text").mapInArrow(learn, "place long, value double, words long").groupBy("place")
            .agg((F.sum("value") / F.sum("words")).alias("value")).toArrow())
    if not rows.num_rows:
        return net
    flat = np.zeros(rows.num_rows)
    flat[rows["place"].to_numpy()] = rows["value"].to_numpy()
    ends = np.cumsum([v.size for v in net.values()])
    return {k: part.reshape(net[k].shape).astype(np.float32) for k, part in zip(net, np.split(flat, ends[:-1]))}


def word_shares(counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Logarithm of the share that every less frequent ``word`` has in the uses of its entry."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_numpy().view(U64)
            rare = ~np.isin(words, frequent)
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (
                words.view(np.int64), (mix(words) % U64(OTHERS)).astype(np.int64), batch["n"].to_numpy())], ["word", "entry", "n"])

    placed = counts.select("word", "n").mapInArrow(place, "word long, entry long, n long")
    totals = placed.groupBy("entry").agg(F.sum("n").alias("total"))
    return placed.join(F.broadcast(totals), "entry").select("word", F.log(F.col("n") / F.col("total")).alias("share"))


def score(docs: DataFrame, frequent: np.ndarray, net: Network, counts: DataFrame | None = None) -> DataFrame:
    """``doc_id``, number of words, summed log-probability and its mean per word.

    ``counts`` are the word counts of a corpus that holds ``docs``; without them, ``docs`` are counted.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen, starts = entries(batch["text"], frequent)
            sums = np.append(0, np.cumsum(log_probabilities(net, seen)))
            n = np.diff(starts) - REACH
            total = sums[starts[:-1] + n] - sums[starts[:-1]]
            words, ends = word_hashes(batch["text"])
            row = np.repeat(np.arange(len(n)), np.diff(ends))
            rare = ~np.isin(words, frequent)
            words, row = words[rare], row[rare]
            order = np.lexsort((words, row))
            words, row = words[order], row[order]
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[:len(words)])
            lists = pa.array(np.searchsorted(row[first], np.arange(len(n) + 1)), pa.int32())
            times = np.diff(np.append(first, len(words)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(np.where(n, total, 0.0)),
                 pa.ListArray.from_arrays(lists, pa.array(words[first].view(np.int64))),
                 pa.ListArray.from_arrays(lists, pa.array(times))],
                ["doc_id", "n_words", "of_entries", "word", "times"])

    shares = word_shares(count_words(docs) if counts is None else counts, frequent)
    key, folder = docs.schema["doc_id"].dataType.simpleString(), fresh_dir(docs.sparkSession, "scored-documents")
    (docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {key}, n_words long, of_entries double, word array<long>, times array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(folder))
    scored = docs.sparkSession.read.parquet(folder)
    of_words = (scored.select("row", F.explode(F.arrays_zip("word", "times")).alias("w")).select("row", "w.*")
                .join(shares, "word").groupBy("row").agg(F.sum(F.col("share") * F.col("times")).alias("of_words")))
    total = F.col("of_entries") + F.coalesce("of_words", F.lit(0.0))
    return scored.join(of_words, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits a language model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_words(docs)
    frequent, uses = corpus_vocabulary(docs, counts)
    return score(docs, frequent, train(docs, frequent, start_network(uses)), counts)
