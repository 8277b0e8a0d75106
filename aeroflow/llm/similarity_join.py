"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Texts are sets of five-word shingles.  Texts with the same set form one class.
A *path* is a series of shingles that a text chooses, each the smallest of its
set under another hash, so two similar texts tend to choose the same ones.
Texts on one path form a bucket and are compared pair by pair on their full
sets.  A first round gives every text a few paths of one shingle.  Where such a
bucket is crowded, as with texts that share a common line, its texts go on to
paths of two shingles, and from crowded ones to paths of four: texts with
little in common part, similar ones stay together.  Every round has as many
paths as the target recall needs, so the rows of a text never multiply.

* A bucket beyond ``BLOCK`` texts is compared in blocks, spread over tasks.
* A pair that meets in several buckets counts only in the first of them.
* Pairs never leave a task: it returns link counts and one link per text that
  keeps linked texts connected.

A text of one to four words is a single shingle.  NULL texts and texts without
words have no links and are a class of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import U64, mix, text_slices, whole_groups, word_hashes
from aeroflow.llm.components import connected_components
from aeroflow.session import read_table

WORDS = 5
SIMILARITY = 0.8
#: Chance that two texts of exactly the least similarity share a path of a round.
RECALL = 0.9999
#: Texts compared with each other in one task.
BLOCK = 1_000
#: Shingles in the paths of each round, and the most texts in a bucket that does not go on to the next.
LENGTHS, CROWDED = (1, 2, 4), 50


def shingle_sets(column: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of every text."""
    hashes, ends = word_hashes(column)
    rolled = hashes.copy()
    for k in range(1, words):
        rolled[:-k or None] = rolled[:-k or None] * U64(0x100000001B3) + hashes[k:]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:  # all words as one shingle
            whole = 0
            for h in hashes[a:b].tolist():
                whole = (whole * 0x100000001B3 + h + 1) % 2**64
            sets.append(np.array([whole] if b > a else [], U64))
    return sets


def paths(sets: list[np.ndarray], length: int, runs: int) -> np.ndarray:
    """``runs`` paths of ``length`` shingles for every set, which must not be empty."""
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    # Hashes are random already; an odd factor gives each choice an order of its own.
    factors = np.random.default_rng(length).integers(0, 2**63, (runs, length), dtype=U64) * U64(2) + U64(1)
    out = np.zeros((len(sets), runs), U64)
    for run in range(runs):
        for factor in factors[run]:
            out[:, run] = mix(out[:, run] + np.minimum.reduceat(shingles * factor, starts) + factor)
    return out.view(np.int64)


def _sketches(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Per document the identity (two hashes) and size of its shingle set, and its paths in each round."""
    runs = [math.ceil(math.log(1 - recall) / math.log(1 - similarity ** length)) for length in LENGTHS]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 21):
            sets = shingle_sets(batch["text"])
            sizes = np.array([len(s) for s in sets])
            one = [int(s.sum(dtype=U64).view(np.int64)) for s in sets]
            two = [int(mix(s + U64(1)).sum(dtype=U64).view(np.int64)) for s in sets]
            filled = [s for s in sets if len(s)]
            rounds = []
            for length, n in zip(LENGTHS, runs):
                chosen = paths(filled, length, n).ravel() if filled else np.zeros(0, np.int64)
                ends = np.append(0, np.cumsum((sizes > 0) * n)).astype(np.int32)
                rounds.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(chosen)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(one), pa.array(two), pa.array(sizes), *rounds],
                                             ["doc_id", "one", "two", "size", *_rounds()])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, one long, two long, size long, " + ", ".join(f"{r} array<long>" for r in _rounds()))


def _rounds() -> list[str]:
    return [f"paths_{length}" for length in LENGTHS]


def _buckets(texts: DataFrame) -> DataFrame:
    """``path`` and ``text`` of all buckets of two or more texts, after texts of crowded ones have gone on."""
    done = []
    for column in _rounds():
        rows = texts.select("text", F.explode(column).alias("path"))
        sizes = rows.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        rows = rows.join(sizes, "path").checkpoint()
        last = column == _rounds()[-1]
        done.append(rows.filter(F.lit(last) | (F.col("n") <= CROWDED)).select("text", "path"))
        going_on = rows.filter(F.col("n") > CROWDED).select("text").distinct()
        if last or going_on.isEmpty():
            return reduce(DataFrame.union, done)
        texts = texts.join(going_on, "text", "left_semi")


def _pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of every hash, which tell the shingles of one bucket apart in three quarters of the space."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _compare(sets: list[np.ndarray], paths: list[np.ndarray], path: int, similarity: float,
             first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For every text of ``first`` the later texts of ``second`` it is similar to and meets here first."""
    sizes = np.array([len(s) for s in sets])
    flat, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    earlier = [p[p < path] for p in paths]
    path_names, path_ids = np.unique(np.concatenate([*earlier, np.array([path])]), return_inverse=True)
    n_paths = np.array([len(p) for p in earlier])
    path_starts = np.cumsum(n_paths) - n_paths
    seen, met = np.zeros(len(flat), np.int32), np.zeros(len(path_names), np.int32)
    for i in first.tolist():
        others = second[second > i] if first is second else second
        if not len(others):
            continue
        mine = ids[starts[i]:starts[i] + sizes[i]]
        seen[mine] = 1
        shared = np.add.reduceat(seen[ids], starts)[others]
        seen[mine] = 0
        near = others[shared >= similarity * (sizes[i] + sizes[others] - shared) - 1e-9]
        if len(near):
            before = path_ids[path_starts[i]:path_starts[i] + n_paths[i]]
            met[before] = 1
            near = near[[not met[path_ids[path_starts[j]:path_starts[j] + n_paths[j]]].any() for j in near]]
            met[before] = 0
            yield i, near


def _links(members: DataFrame, similarity: float) -> DataFrame:
    """Link counts and connecting links, from texts with their sets dealt to buckets and blocks."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "deal", rows=2_000):
            deal, text = table["deal"].to_numpy(), table["text"].to_numpy()
            cuts = [0, *(np.flatnonzero(deal[1:] != deal[:-1]) + 1).tolist(), len(deal)]
            n_links, to = np.zeros(len(deal), np.int64), np.arange(len(deal))

            def root(i: int) -> int:
                while to[i] != i:
                    to[i] = to[to[i]]
                    i = to[i]
                return i

            for a, b in zip(cuts[:-1], cuts[1:]):
                # A document given twice is one text.
                once = a + np.unique(text[a:b], return_index=True)[1]
                if len(once) < 2:
                    continue
                rows = table.take(once)
                sets = [_unpack(s) for s in rows["shingles"].to_pylist()]
                paths = [np.array(p) for p in rows["paths"].to_pylist()]
                side = rows["side"].to_numpy()
                first = np.flatnonzero(side == 0)
                second = np.flatnonzero(side == 1) if side.any() else first
                for i, near in _compare(sets, paths, rows["path"][0].as_py(), similarity, first, second):
                    n_links[once[i]] += len(near)
                    n_links[once[near]] += 1
                    for j in once[near].tolist():
                        x, y = root(int(once[i])), root(j)
                        to[max(x, y)] = min(x, y)
            linked = np.flatnonzero(n_links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text[linked]), pa.array(text[[root(i) for i in linked]].astype(np.int64)),
                 pa.array(n_links[linked])], ["text", "to", "n_links"])

    return members.repartition("deal").sortWithinPartitions("deal").mapInArrow(link, "text long, to long, n_links long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of its linked texts), ``n_links`` and ``n_copies`` of every document.

    ``n_links`` counts the other texts of at least ``similarity``; documents
    with the same shingle set are one text, of which there are ``n_copies``.
    """
    sketches = _sketches(docs, similarity, recall).checkpoint()
    identity = ["one", "two", "size"]
    texts = (sketches.filter("size > 0").groupBy(*identity).agg(
        F.min("doc_id").alias("text"), F.count("*").alias("n_copies"), *[F.first(r).alias(r) for r in _rounds()]).checkpoint())

    buckets = _buckets(texts.select("text", *_rounds())).checkpoint()
    by_text = buckets.groupBy("text").agg(F.sort_array(F.collect_set("path")).alias("paths"))
    placed = by_text.select("text", "paths", F.explode("paths").alias("path"))
    # All pairs of a bucket have met before if its texts share one earlier path.
    sizes = placed.groupBy("path").agg(F.count("*").alias("n"), F.min(F.col("paths")[0]).alias("low"),
                                       F.max(F.col("paths")[0]).alias("high"))
    needed = sizes.filter("low <> high OR low = path").select("path", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(needed, "path").groupBy("text", "paths").agg(
        F.collect_list(F.struct("path", "blocks")).alias("buckets"))

    def add_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            sets = pa.array([_pack(s) for s in shingle_sets(batch["body"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["text"], batch["paths"], batch["buckets"], sets],
                                             ["text", "paths", "buckets", "shingles"])

    bodies = docs.select(F.col("doc_id").cast("long").alias("text"), F.col("text").alias("body"))
    joined = placed.join(bodies, "text").select("text", "paths", "buckets", "body")
    with_sets = joined.mapInArrow(add_sets, joined.drop("body").withColumn("shingles", F.lit(b"")).schema)
    block = F.pmod(F.xxhash64("text"), F.col("blocks"))
    # Block i meets block j in the deal (i, j); within one block all texts are on the same side.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, block).alias("i"), F.greatest(k, block).alias("j"), (block > k).cast("int").alias("side")))
    members = (with_sets.select("text", "paths", "shingles", F.explode("buckets").alias("b"))
               .select("text", "paths", "shingles", "b.*").select("*", F.explode(pairs).alias("p"))
               .select("text", "paths", "shingles", "path", "p.side", F.xxhash64("path", "p.i", "p.j").alias("deal")))
    links = _links(members, similarity).checkpoint()

    component = connected_components(links.select(F.col("text").alias("a"), F.col("to").alias("b")))
    linked = (links.groupBy("text").agg(F.sum("n_links").alias("n_links"))
              .join(component.withColumnRenamed("node", "text"), "text", "left"))
    classes = texts.join(linked, "text", "left").select(
        *identity, "n_copies", F.coalesce("component", "text").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketches.join(classes, identity, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The first document of every class of near duplicates, with all its columns.

    Rows that repeat both id and text stay once; rows without an id all stay.
    """
    others = near_duplicates(docs).filter("doc_id <> class_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once).select(*[F.col(f"`{c}`") for c in docs.columns])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
