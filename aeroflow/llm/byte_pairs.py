"""Byte-pair encoding and decoding of texts, exactly as the tokenizer's own merge order gives it.

A text is split into pieces by the tokenizer's pattern, and every piece is
encoded on its own.  Merging a piece step by step gives one last token for each
of its prefixes.  An automaton lists, for every position, the tokens that end
there.  Such a token is the last one of the prefix if it can stand beside the
last token of what comes before it, that is, if no merge joins the two across
their border at any time.  One pass stores the last token of every prefix;
following these tokens back from the end gives the ids.

The work is in proportion to the length of a piece, so one word of a million
characters is encoded like any other.  Pieces that occur again are looked up.

NULL and empty texts have no ids; the text of no ids is empty.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.llm.arrow_text import text_slices
from aeroflow.session import read_table

#: How byte-level tokenizers split a text.
PIECES = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place between two pieces in any text.
BORDER = regex.compile(r"(?<=\S)(?= \S)")
#: Characters of a long text that are split at once, and pieces and pairs kept for reuse by one Python worker.
PART, KEPT = 1 << 20, 300_000
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter by which a vocabulary file spells each byte: its own if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _OtherClass(Exception):
    """A piece has a character that the tokenizer takes for another kind than the pattern does."""


class BytePairs:
    """The byte-level tokenizer in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], content["added_tokens"]
        if content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"] or model["type"] != "BPE":
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters, vocabulary = _byte_letters(), model["vocab"]
        self.spelling = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        # When each token is made and of which two parts; single bytes are there from the start.
        self._made = dict.fromkeys(vocabulary.values(), -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for time, (left, right) in enumerate(model["merges"]):
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._merges[pair] = time
            self._made[whole], self._parts[whole] = time, pair
        self._suffixes = ahocorasick.Automaton()
        whole = set()
        for i in sorted(self.spelling, key=self._made.get):
            # A token that its own bytes don't merge into never occurs.
            if i not in self._parts or whole.issuperset(self._parts[i]) and self._side_by_side(*self._parts[i], self._made[i]):
                whole.add(i)
                self._suffixes.add_word(self.spelling[i].decode("latin-1"), (i, len(self.spelling[i])))
        self._suffixes.make_automaton()
        self._added = {a["content"]: np.array([a["id"]], "<u4").tobytes() for a in added}
        self.spelling |= {a["id"]: a["content"].encode() for a in added}
        self._at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True))) + ")")
        self._fits: dict[int, bool] = {}
        self._known = _Known(self._encode_piece)
        self._file, self._library = tokenizer_file, None

    def _side_by_side(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge earlier than ``before`` crosses the border between two tokens.

        Goes back in time: what was made last is taken apart first, so that
        every two parts that ever met at the border are looked at.  Of equal
        merges the one further left comes first.
        """
        left_until, right_until = before, before - 1
        while True:
            time = self._merges.get((left, right), _NEVER)
            if time < left_until and time <= right_until:
                return False
            if self._made[left] > self._made[right]:
                left_until, left = self._made[left], self._parts[left][1]
            elif right in self._parts:
                right_until, right = self._made[right], self._parts[right][0]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        last, fits = [-1] * len(text), self._fits
        for end, (token, size) in self._suffixes.iter(text):  # longer tokens first
            if last[end] >= 0:
                continue
            if size <= end:
                pair = last[end - size] << 32 | token
                if pair not in fits:
                    if len(fits) > KEPT:
                        fits.clear()
                    fits[pair] = self._side_by_side(last[end - size], token)
                if not fits[pair]:
                    continue
            last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.spelling[last[end]])
        return np.array(ids[::-1], "<u4").tobytes()

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without added tokens."""
        at = 0
        while at < len(text):
            border = BORDER.search(text, at + PART) if len(text) - at > PART else None
            end = border.start() if border else len(text)
            part = text[at:end]
            try:
                yield b"".join(map(self._known.__getitem__, PIECES.findall(part)))
            except _OtherClass:
                yield b"".join(self._encode_piece(part[a:b]) for a, b in self._split_by_library(part))
            at = end

    def _split_by_library(self, text: str) -> list[tuple[int, int]]:
        """Places of the pieces where a text has characters of a newer Unicode version than the tokenizer knows."""
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_file(self._file).pre_tokenizer
        return [place for _, place in self._library.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self._added:
            return b"".join(self._encode_plain(text))
        return b"".join(self._added.get(part) or b"".join(self._encode_plain(part)) for part in self._at_added.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Known(dict):
    """Ids of the pieces seen so far."""

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        # Whether a newly assigned character is a letter depends on the Unicode version.
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            raise _OtherClass
        if len(self) > KEPT:
            self.clear()
        ids = self[piece] = self._encode(piece)
        return ids


_loaded: dict[str, BytePairs] = {}


def byte_pairs(tokenizer_file: str) -> BytePairs:
    """The tokenizer of this Python worker, which keeps what it has encoded between tasks."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = BytePairs(tokenizer_file)
    return _loaded[tokenizer_file]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, 4 bytes per id, little endian) of every row's ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 21):
            encoder = byte_pairs(tokenizer_file)
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            decoder = byte_pairs(tokenizer_file)
            texts = [decoder.decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, ids binary, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text they decode to."""
    return decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded with ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return encoding_digests(read_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
