"""Token counts of a byte-level BPE tokenizer by a finite-state transducer.

A byte-level tokenizer never joins text across a space that stands between two
characters that are not white space.  The text between such cuts, a *symbol*,
is read on its own, so the tokenizer is a deterministic transducer with two
states, at the start of a text and behind a cut, and one transition per state
and symbol, annotated with the tokens it emits.  Transitions are compiled with
the tokenizer library when a symbol first appears and kept for later texts.

Every symbol leads to the state behind a cut.  The state map of any chunk is
therefore that state and a number of tokens, and maps compose by addition: one
prefix sum over all symbols of a batch gives the counts of all its texts.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aeroflow.llm.arrow_text import text_slices, utf8
from aeroflow.session import read_table

#: A space that always separates tokens.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Compiled transitions kept per state and Python worker; beyond it they are compiled anew.
MAX_TRANSITIONS = 2_000_000


class _Transitions:
    """Compiled transitions of one state: symbol -> emitted token ids."""

    def __init__(self, tokenizer, opens: np.ndarray | None):
        self._tokenizer, self._opens = tokenizer, opens
        self.clear()

    def clear(self) -> None:
        self.symbols = pa.array([], pa.large_string())
        self.emitted = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _read(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, symbols: list[str], emitted: np.ndarray, ids: np.ndarray) -> None:
        self.symbols = pa.concat_arrays([self.symbols, pa.array(symbols, pa.large_string())])
        self.first = np.append(self.first, len(self.ids) + np.cumsum(emitted) - emitted)
        self.emitted = np.append(self.emitted, emitted)
        self.ids = np.append(self.ids, ids)

    def compile(self, symbols: list[str]) -> None:
        alone = symbols
        if self._opens is not None:
            # Behind a cut many symbols are read in one go: their tokens begin where one starts with a space.
            together = [s for s in symbols if s and " " not in s and s == s.strip()]
            alone = [" " + s for s in symbols if not (s and " " not in s and s == s.strip())]
            for at in range(0, len(together), 5000):
                part = together[at:at + 5000]
                ids = np.array(self._read([" " + " ".join(part)])[0], np.uint32)
                begins = np.flatnonzero(self._opens[ids])
                self._add(part, np.diff(np.append(begins, len(ids))), ids)
        if alone:
            ids = self._read(alone)
            self._add([s[self._opens is not None:] for s in alone], np.array([len(i) for i in ids]),
                      np.array([x for i in ids for x in i], np.uint32))

    def of(self, symbols: pa.Array) -> np.ndarray:
        """Number of the transition of every symbol."""
        coded = symbols.cast(pa.large_string()).dictionary_encode()
        if len(self.symbols) > MAX_TRANSITIONS:
            self.clear()
        known = pc.index_in(coded.dictionary, value_set=self.symbols)
        if known.null_count:
            self.compile(coded.dictionary.filter(pc.is_null(known)).to_pylist())
            known = pc.index_in(coded.dictionary, value_set=self.symbols)
        return known.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


class Transducer:
    """The tokenizer in ``tokenizer_file`` as compiled transitions."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        opens = np.zeros(tokenizer.get_vocab_size(), bool)
        for token, i in tokenizer.get_vocab().items():
            opens[i] = token.startswith("Ġ")  # how a byte-level vocabulary spells a leading space
        self.start, self.behind_cut = _Transitions(tokenizer, None), _Transitions(tokenizer, opens)

    def read(self, column: pa.Array, ids: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Number of tokens of every text and, if asked for, all their ids one after the other."""
        column = column.fill_null("")
        pieces = pc.split_pattern(column, " ")
        # Spaces next to other white space are no cuts; such texts are cut by the full rule.
        uneven = pc.match_substring_regex(column, r"(?:^|[\s\v\x1c-\x1f\x{85}\x{a0}]|[\p{Z}]) | (?:$|[\s\v\x1c-\x1f\x{85}]|\p{Z})")
        if pc.any(uneven).as_py():
            odd = iter([CUT.split(t) for t in column.filter(uneven).to_pylist()])
            flags = uneven.to_pylist()
            regular = pieces
            pieces = pa.array([next(odd) if u else regular[i].as_py() for i, u in enumerate(flags)],
                              pa.list_(pa.string()))
        rows = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        symbols = pieces.flatten()
        firsts = rows[:-1]
        if not len(column):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32) if ids else None
        start, behind = self.start.of(symbols.take(pa.array(firsts))), self.behind_cut.of(symbols)
        emitted = self.behind_cut.emitted[behind]
        emitted[firsts] = self.start.emitted[start]
        sums = np.append(0, np.cumsum(emitted))
        counts = sums[rows[1:]] - sums[rows[:-1]]
        if not ids:
            return counts, None
        both = np.append(self.behind_cut.ids, self.start.ids)
        first = self.behind_cut.first[behind]
        first[firsts] = len(self.behind_cut.ids) + self.start.first[start]
        return counts, gather(both, first, emitted)


_loaded: dict[str, Transducer] = {}


def transducer(tokenizer_file: str) -> Transducer:
    """The transducer of this Python worker, which keeps its transitions between tasks."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = Transducer(tokenizer_file)
    return _loaded[tokenizer_file]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """UTF-8 length and number of tokens of every text, and whether they exceed ``limit``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, _ = transducer(tokenizer_file).read(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(utf8(batch["text"])[1])), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {key}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the tokenizer ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
