"""Removing repeated passages with a suffix array built by bucket-pointer refinement.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id or earlier in the same document.

Sorting every suffix of a large corpus would move it many times over.  Most
suffixes have no equal, though, and a cheap first bucketing shows which:

1. Every string of ``LENGTH`` bytes falls into the bucket of its *anchor*, the
   substring of ``GRAM`` bytes with the smallest hash in it.  Neighbouring
   strings share anchors, so a document gives one row per run of strings.
   Equal strings have equal anchors, so buckets with one run are done.
2. Equal runs in a bucket are repeats as a whole.
3. What is left are different runs around the same anchor.  Their text goes to
   the task of the bucket, which sorts its suffixes: buckets by the first bytes
   are refined by the bucket numbers found further on, and the new numbers serve
   the next round, until they tell apart strings of ``LENGTH`` bytes.

A bucket with very many different runs is refined at once into one bucket per
string, so no task has to hold it.  Equal runs and equal strings of one slice of
documents are settled before they are sent, so many copies of a text stay few
rows.  Of such strings only hashes are sent, in order, and each is compared with
the one before, so a task holds none of them.

Texts are taken as UTF-8; NULL is empty.  Documents without text, or shorter
than ``LENGTH``, stay as they are.  Every row is a document of its own: rows
with the same id follow each other as they were read, and rows without an id
come after all others, so the first of several equal rows keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import BYTE_CODES, PIECE, U64, RollingHash, mix, text_slices, utf8, whole_groups
from aeroflow.session import fresh_dir, read_table

LENGTH = 100
GRAM = 32
#: Different runs around one anchor, in a slice of documents and in all, beyond which a bucket is refined at once.
CROWD_IN_SLICE, CROWD = 500, 20_000
#: What becomes of a run: compared, repeated as a whole, or sent for sorting alone or with its bucket.
_COMPARE, _REPEATED, _SORT, _SORT_ALONE = range(4)
#: Byte values of a second hash, which confirms that strings are equal.
_CHECK_CODES = mix(BYTE_CODES) | U64(1)


def _pack(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Start and number of strings of a run in one integer; a run is never longer than a piece."""
    return start.astype(np.int64) << 21 | count


def _unpack(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> 21, runs & (1 << 21) - 1


def anchored_runs(text: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes with the same anchor: anchor hash, content hash, start and count."""
    found = []
    window = length - gram + 1
    for begin in range(0, len(text) - length + 1, PIECE):
        piece = text[begin:begin + PIECE + length - 1]
        sums = RollingHash(piece)
        grams = sums.windows(gram)
        # The place in the low bits makes the first of equal hashes the smallest.
        low = (grams & ~U64((1 << 21) - 1)) | np.arange(len(grams), dtype=U64)
        width = 1
        while width * 2 <= window:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < window:
            low = np.minimum(low[:width - window], low[window - width:])
        anchor = (low & U64((1 << 21) - 1)).astype(np.int64)
        start = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        count = np.diff(np.append(start, len(anchor)))
        found.append((grams[anchor[start]], sums.of(start, start + count + length - 1), start + begin, count))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, d) for d in (U64, U64, int, int))


def _place_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``copy`` and ``text`` of all rows; the first two are unique together and give the order of documents.

    ``copy`` is 0 for an id that occurs once and -1 for rows without an id.  Only rows that
    their id does not tell apart are written, with a number that then stays the same in every pass.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    shared, numbered = fresh_dir(spark, "shared-ids"), fresh_dir(spark, "numbered-documents")
    (docs.filter("id IS NOT NULL").groupBy("id").count().filter("count > 1").select("id", F.lit(True).alias("shared"))
     .write.mode("overwrite").parquet(shared))
    marked = docs.join(spark.read.parquet(shared), "id", "left")
    number = F.monotonically_increasing_id() + 1
    (marked.filter("id IS NULL OR shared").select("id", "text", number.alias("number"))
     .select(F.coalesce("id", "number").alias("id"), F.when(F.col("id").isNull(), -1).otherwise(F.col("number")).alias("copy"), "text")
     .write.mode("overwrite").parquet(numbered))
    return marked.filter("id IS NOT NULL AND shared IS NULL").select("id", F.lit(0).cast("long").alias("copy"), "text").union(
        spark.read.parquet(numbered))


def _order(doc: np.ndarray, copy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort keys, the last one first, that put documents in order."""
    return (copy, doc, copy < 0) if copy.any() else (doc,)


def sort_out(key: np.ndarray, content: np.ndarray, doc: np.ndarray, copy: np.ndarray, run: np.ndarray,
             fate: np.ndarray, crowd: int) -> np.ndarray:
    """New fate of every run, given all runs of its bucket; -1 for runs that have no equal strings elsewhere."""
    order = np.lexsort((run, *_order(doc, copy), content, key))
    k, c = key[order], content[order]
    new_key = np.append(True, k[1:] != k[:-1])
    new_run = new_key | np.append(True, c[1:] != c[:-1])
    bucket = np.cumsum(new_key) - 1
    kinds = np.bincount(bucket, weights=new_run)[bucket]
    alone = np.bincount(bucket, weights=fate[order] == _SORT_ALONE)[bucket] > 0
    out = np.empty(len(key), np.int64)
    out[order] = np.where(~new_run, _REPEATED, np.where(alone | (kinds > crowd), _SORT_ALONE, np.where(kinds > 1, _SORT, -1)))
    return out


def equal_strings(bodies: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Body, offset and bucket number of all strings of ``length`` bytes in ``bodies`` that have an equal.

    Bucket-pointer refinement: places start in buckets by their first eight
    bytes.  A bucket of several places is refined by the numbers of the
    buckets ``width`` bytes further on, which doubles the width it tells apart.
    """
    text = np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    first = np.zeros(len(text) - 8, U64)
    for k in range(8):
        first = first << U64(8) | text[k:len(text) - 8 + k]
    number = np.unique(first, return_inverse=True)[1].astype(U64)
    width, issued = 8, int(number.max()) + 1
    while width < length:
        step = min(width, length - width)
        open_places = np.flatnonzero(np.bincount(number.astype(np.int64))[number.astype(np.int64)] > 1)
        pointer = number[np.minimum(open_places + step, len(number) - 1)]
        pairs, refined = np.unique(number[open_places] << U64(32) | pointer, return_inverse=True)
        number[open_places] = refined.astype(U64) + U64(issued)
        issued += len(pairs)
        width += step
    counts = np.maximum(sizes - length + 1, 0)
    body = np.repeat(np.arange(len(bodies)), counts)
    offset = np.arange(len(body)) - np.repeat(np.cumsum(counts) - counts, counts)
    bucket = number[(np.cumsum(sizes) - sizes)[body] + offset].astype(np.int64)
    shared = np.bincount(bucket)[bucket] > 1 if len(bucket) else np.zeros(0, bool)
    return body[shared], offset[shared], bucket[shared]


def _find_runs(docs: DataFrame, crowd: int) -> DataFrame:
    """Runs of all documents, with equal ones of a slice already settled."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, ends = utf8(batch["text"])
            rows = [(*anchored_runs(data[a:b]), i) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b - a >= LENGTH]
            if not rows:
                continue
            key, content, start, count = (np.concatenate(x) for x in list(zip(*rows))[:4])
            row = np.repeat([r[4] for r in rows], [len(r[0]) for r in rows])
            doc, copy = batch["id"].to_numpy()[row], batch["copy"].to_numpy()[row]
            run = _pack(start, count)
            fate = sort_out(key, content, doc, copy, run, np.zeros(len(key), np.int64), crowd)
            fate[(fate == -1) | (fate == _SORT)] = _COMPARE
            # Of a crowd only some runs need to tell the bucket of it; settled runs go anywhere.
            alone = np.flatnonzero(fate == _SORT_ALONE)
            settled = fate == _REPEATED
            if len(alone):
                order = alone[np.argsort(key[alone], kind="stable")]
                k = key[order]
                begin = np.flatnonzero(np.append(True, k[1:] != k[:-1]))
                place = np.arange(len(k)) - np.repeat(begin, np.diff(np.append(begin, len(k))))
                settled[order[place >= 2]] = True
            key = np.where(settled, mix(doc.astype(U64) ^ mix(copy.astype(U64)) ^ run.astype(U64)), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key.view(np.int64), content.view(np.int64), doc, run, np.where(settled, fate + 4, fate), copy)],
                ["key", "content", "id", "run", "fate", "copy"])

    return docs.mapInArrow(find, "key long, content long, id long, run long, fate long, copy long")


def _settle(runs: DataFrame, crowd: int) -> DataFrame:
    """Runs that are repeated or have to be sorted, with their bucket."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", rows=200_000):
            key, content, doc, copy, run, fate = (
                table[c].to_numpy() for c in ("key", "content", "id", "copy", "run", "fate"))
            fate = fate.copy()
            unsettled = fate < 4
            fate[~unsettled] -= 4
            if unsettled.any():
                fate[unsettled] = sort_out(*(x[unsettled] for x in (key, content, doc, copy, run, fate)), crowd)
            keep = fate > 0
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (doc, copy, key, run, fate)],
                                             ["id", "copy", "key", "run", "fate"])

    return runs.repartition("key").sortWithinPartitions("key").mapInArrow(
        settle, "id long, copy long, key long, run long, fate long")


def _join_neighbours(doc: np.ndarray, copy: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document and run of all strings that start at the given places."""
    order = np.lexsort((start, copy, doc))
    doc, copy, start = doc[order], copy[order], start[order]
    new = (doc[1:] != doc[:-1]) | (copy[1:] != copy[:-1]) | (start[1:] != start[:-1] + 1) | (start[1:] % PIECE == 0)
    first = np.flatnonzero(np.append(True, new)[:len(doc)])
    return doc[first], copy[first], _pack(start[first], np.diff(np.append(first, len(doc))))


def _cut_out(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Text of the runs to sort, by bucket, and hashes of the strings to sort alone.

    Of equal strings in a slice of documents only the first is sent for comparison; runs of the others are ``late``.
    """

    def pieces(key, check, doc, copy, run, late, body=None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (key, check, doc, copy, run)), pa.array(np.full(len(key), late)),
             pa.array(body or [None] * len(key), pa.binary())], ["key", "check", "id", "copy", "run", "late", "body"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, ends = utf8(batch["text"])
            docs, copies = batch["id"].to_numpy(), batch["copy"].to_numpy()
            whole, bodies, single = [], [], []
            for row, runs in enumerate(batch["runs"].to_pylist()):
                text = data[ends[row]:ends[row + 1]]
                for r in runs or ():
                    start, count = _unpack(r["run"])
                    body = text[start:start + count + LENGTH - 1]
                    if r["fate"] == _SORT:
                        whole.append((r["key"], row, r["run"]))
                        bodies.append(body.tobytes())
                    else:  # every string is a bucket of its own
                        single.append((RollingHash(body).windows(LENGTH), RollingHash(body, _CHECK_CODES).windows(LENGTH),
                                       np.full(count, row), np.arange(start, start + count)))
            if whole:
                key, row, run = np.array(whole, np.int64).T
                yield pieces(key, np.zeros_like(key), docs[row], copies[row], run, False, bodies)
            if single:
                key, check, row, start = (np.concatenate(x) for x in zip(*single))
                order = np.lexsort((start, *_order(docs[row], copies[row]), check, key))
                key, check, row, start = key[order].view(np.int64), check[order].view(np.int64), row[order], start[order]
                again = np.append(False, (key[1:] == key[:-1]) & (check[1:] == check[:-1]))
                first = ~again
                yield pieces(key[first], check[first], docs[row[first]], copies[row[first]], _pack(start[first], 1), False)
                doc, copy, run = _join_neighbours(docs[row[again]], copies[row[again]], start[again])
                anywhere = mix(doc.astype(U64) ^ mix(copy.astype(U64)) ^ run.astype(U64)).view(np.int64)
                yield pieces(anywhere, np.zeros_like(run), doc, copy, run, True)

    wanted = marks.filter(F.col("fate") != _REPEATED).groupBy("id", "copy").agg(
        F.collect_list(F.struct("key", "run", "fate")).alias("runs"))
    # An outer join, as in the last step, lets both share one exchange of the texts.
    joined = docs.join(wanted, ["id", "copy"], "left").select(
        "id", "copy", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs")
    return joined.mapInArrow(cut, "key long, check long, id long, copy long, run long, late boolean, body binary")


def _sort_buckets(pieces: DataFrame) -> DataFrame:
    """Runs of strings that start earlier too, found by sorting single strings and the text of each bucket."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            n = batch["body"].null_count  # single strings come before all texts
            if n:
                strings = batch.slice(0, n)
                key, check = strings["key"].to_numpy(), strings["check"].to_numpy()
                again = np.append((key[0], check[0]) == last, (key[1:] == key[:-1]) & (check[1:] == check[:-1]))
                last = key[-1], check[-1]
                late = again | strings["late"].to_numpy(zero_copy_only=False)
                yield strings.select(["id", "copy", "run"]).filter(pa.array(late))
            if n < batch.num_rows:
                batches = chain([batch.slice(n)], batches)
                break
        for table in whole_groups(batches, "key"):
            body, offset, bucket = equal_strings(table["body"].to_pylist())
            doc, copy, run = (table[c].to_numpy()[body] for c in ("id", "copy", "run"))
            start = _unpack(run)[0] + offset
            order = np.lexsort((start, *_order(doc, copy), bucket))
            later = order[1:][bucket[order[1:]] == bucket[order[:-1]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in _join_neighbours(doc[later], copy[later], start[later])], ["id", "copy", "run"])

    in_order = [F.col("body").isNotNull(), "key", "check", F.col("copy") < 0, "id", "copy", "run"]
    return pieces.repartition("key").sortWithinPartitions(*in_order).mapInArrow(sort, "id long, copy long, run long")


def covered_spans(runs: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Merged ``(start, end)`` byte spans of packed runs."""
    start, count = _unpack(np.sort(runs))
    end = np.maximum.accumulate(start + count + length - 1)
    new = np.append(True, start[1:] > end[:-1])[:len(start)]
    return np.stack([start[new], end[np.append(new[1:], True)[:len(start)]]], axis=1)


def remove_repeats(docs: DataFrame, crowd_in_slice: int = CROWD_IN_SLICE, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, the bytes left of every document (``kept``), its size and what was removed.

    The crowd limits decide where the work is done, never what is removed.
    """
    docs = _place_documents(docs)
    marks = _settle(_find_runs(docs, crowd_in_slice), crowd).checkpoint()
    late = _sort_buckets(_cut_out(docs, marks))
    removed = (marks.filter(F.col("fate") == _REPEATED).select("id", "copy", "run").union(late)
               .groupBy("id", "copy").agg(F.collect_list("run").alias("runs")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, ends = utf8(batch["text"])
            runs, run_ends = batch["runs"].flatten().to_numpy(), np.append(0, np.cumsum(
                batch["runs"].value_lengths().fill_null(0).to_numpy()))
            kept, cut, spans_of = [], [], []
            for row in range(batch.num_rows):
                text = data[ends[row]:ends[row + 1]]
                spans = covered_spans(runs[run_ends[row]:run_ends[row + 1]])
                edges = [0, *spans.ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                cut.append(len(text) - len(kept[-1]))
                spans_of.append(len(spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(ends)), pa.array(cut), pa.array(spans_of), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    doc_id = F.when(F.col("copy") >= 0, F.col("id")).alias("doc_id")
    return docs.join(removed, ["id", "copy"], "left").select(doc_id, "text", "runs").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
