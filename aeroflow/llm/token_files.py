"""Token id files: independent zstandard frames with a seek table, written and read by Spark tasks.

A dataset is a folder of ``part-NNNNN.tokens`` files in ascending document
order and a ``manifest`` table with one row per file.  A file holds

* frames of token ids (unsigned 32-bit, little endian) of whole documents, each
  compressed on its own with a content checksum,
* a skippable frame with the compressed document index: ids, lengths and frame
  numbers,
* a skippable frame with the seek table: compressed size, size and checksum of
  every frame, in the layout of the seekable zstandard format.

A reader fetches the two tables at the end and then only the frames that hold
the documents it wants.  A retried task replaces its file with the same
content.  NULL and empty texts hold the end id alone; a NULL document id is
kept; equal ids stay next to each other.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import text_slices
from aeroflow.llm.token_counts import transducer
from aeroflow.session import fresh_dir, read_table

END_ID = 2
#: Token ids per frame; a longer document has a frame of its own.
FRAME_IDS = 1 << 19
_INDEX_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = np.iinfo(np.int64).min


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else "file://" + os.path.abspath(uri))


class TokenFileWriter:
    """Writes documents in the order they come."""

    def __init__(self, out):
        self._out, self._compressor = out, zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._held: list[np.ndarray] = []
        self._held_ids = 0
        self._frames: list[tuple[int, int, int]] = []
        self._index: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        at = token = 0
        ends = np.cumsum(lengths)
        while at < len(doc_ids):
            fits = int(np.searchsorted(ends, token + FRAME_IDS - self._held_ids, "right"))
            if fits <= at:
                if self._held_ids:
                    self._flush()
                    continue
                fits = at + 1
            self._held.append(ids[token:ends[fits - 1]])
            self._held_ids += int(ends[fits - 1]) - token
            self._index.append((doc_ids[at:fits], lengths[at:fits], np.full(fits - at, len(self._frames), np.int64)))
            at, token = fits, int(ends[fits - 1])

    def _flush(self) -> None:
        raw = np.concatenate(self._held).astype("<u4").tobytes()
        packed = self._compressor.compress(raw)
        self._out.write(packed)
        self._frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self._held, self._held_ids = [], 0

    def close(self) -> tuple[int, int]:
        """Write the tables; return the number of documents and of token ids."""
        if self._held_ids:
            self._flush()
        index = np.concatenate([np.stack(x) for x in self._index], axis=1) if self._index else np.zeros((3, 0), np.int64)
        packed = self._compressor.compress(index.astype("<i8").tobytes())
        self._out.write(struct.pack("<II", _INDEX_MAGIC, len(packed)) + packed)
        table = b"".join(struct.pack("<III", *f) for f in self._frames) + struct.pack(
            "<IBI", len(self._frames), 0x80, _FOOTER_MAGIC)
        self._out.write(struct.pack("<II", _TABLE_MAGIC, len(table)) + table)
        return index.shape[1], int(index[1].sum())


class TokenFileReader:
    """Random access to the documents of one file."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _FOOTER_MAGIC or flags != 0x80:
            raise ValueError("not a token file")
        self._frames = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self._starts = np.cumsum(self._frames[:, 0]) - self._frames[:, 0]
        index_at = int(self._frames[:, 0].sum())
        packed = struct.unpack("<II", self._at(index_at, 8))[1]
        index = zstandard.decompress(self._at(index_at + 8, packed))
        self.doc_ids, self.lengths, self.frame = np.frombuffer(index, "<i8").reshape(3, -1)

    def _at(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frames(self, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of the index and the token ids of every frame that holds a wanted row."""
        for k in np.unique(self.frame if wanted is None else self.frame[wanted]):
            packed, size, checksum = map(int, self._frames[k])
            raw = zstandard.decompress(self._at(int(self._starts[k]), packed), max_output_size=size)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {k} is damaged")
            yield np.flatnonzero(self.frame == k), np.frombuffer(raw, "<u4")


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them to ``folder`` in ascending ``doc_id`` order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        fs, base = _file_system(folder)
        fs.create_dir(base, recursive=True)
        name = f"{base}/part-{part:05d}.tokens"
        attempt = f"{name}.{TaskContext.get().taskAttemptId()}"
        with fs.open_output_stream(attempt) as out:
            writer = TokenFileWriter(out)
            for batch in text_slices(batches):
                counts, ids = transducer(tokenizer_file).read(batch["text"], ids=True)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                writer.add(batch["doc_id"].fill_null(_NO_ID).to_numpy(), counts + 1, ids)
            n_docs, n_tokens = writer.close()
        fs.move(attempt, name)
        yield pa.RecordBatch.from_pylist([{"part": part, "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    (ordered.mapInArrow(write, "part long, n_docs long, n_tokens long")
     .write.mode("overwrite").parquet(f"{folder}/manifest"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (bytes, 4 per id) of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _file_system(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with fs.open_input_file(f"{base}/part-{row['part']:05d}.tokens") as file:
                reader = TokenFileReader(file)
                starts = row["before"] + np.cumsum(reader.lengths) - reader.lengths
                for rows, ids in reader.frames():
                    ends = np.append(0, np.cumsum(reader.lengths[rows])) * 4
                    ids = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                    doc_ids = reader.doc_ids[rows]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(starts[rows]), ids.cast(pa.binary())],
                        ["doc_id", "start", "ids"])

    files = spark.read.parquet(f"{folder}/manifest")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("part", before.alias("before"))  # one row per file
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as token files, read them back and return place, length and checksum of every document."""
    folder = fresh_dir(spark, "token-files")
    write_tokens(docs, tokenizer_file, folder)
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, encoded with ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return token_file_digests(spark, read_table(spark, data_dir, "documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
