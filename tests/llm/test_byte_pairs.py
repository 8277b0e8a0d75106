"""Byte-pair encoding against the tokenizer library, which the operator itself does not use to encode."""

import hashlib
import os
import random

import numpy as np
import pytest

from aeroflow.llm import byte_pairs


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def _texts(encoder, n=4000):
    """Texts made up for the test: repeated letters, joined tokens and characters of many scripts."""
    rng = random.Random(5)
    tokens = [t for t in (b.decode("utf-8", "ignore") for b in encoder.spelling.values()) if t]
    for k in range(n):
        if k % 3 == 0:
            yield "".join(rng.choice("ab e'\n") for _ in range(rng.randint(1, 40)))
        elif k % 3 == 1:
            yield "".join(rng.choice(tokens) for _ in range(rng.randint(1, 8)))
        else:
            yield "".join(chr(rng.choice([rng.randint(1, 0x2FFF), rng.randint(0x10000, 0x323AF)])) for _ in range(9))


def test_ids_and_text_equal_the_library(tokenizer_file, library, monkeypatch):
    encoder = byte_pairs.BytePairs(tokenizer_file)
    odd = ["", " ", "  a  b ", "a<|endoftext|> b<|endoftext|>", "<|endoftext|", "\x1c a\x85b", "a" * 5001, "ab" * 3000,
           "word " * 300]
    monkeypatch.setattr(byte_pairs, "PART", 100)  # long texts are split in parts
    for text in [*odd, *_texts(encoder)]:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:100]
        assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_cut_characters_decode_as_in_the_library(tokenizer_file, library):
    encoder = byte_pairs.BytePairs(tokenizer_file)
    ids = np.frombuffer(encoder.encode("é\U0001F9FF漢"), "<u4")
    for cut in range(len(ids)):
        part = np.delete(ids, cut)
        assert encoder.decode(part.tobytes()) == library.decode(part.tolist(), skip_special_tokens=False)


def test_digests(spark, tokenizer_file, library):
    texts = [None, "", "one two", "one two", "don't <|endoftext|>", "x" * 3000]
    docs = spark.createDataFrame([(i, b"z", t) for i, t in enumerate(texts)] + [(None, None, "no id")],
                                 "doc_id long, ids binary, text string")  # a column named like a result
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_pairs.encoding_digests(docs, tokenizer_file).collect()}
    expected = {}
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256((text or "").encode()).hexdigest())
    assert got == expected
    assert byte_pairs.encoding_digests(docs.limit(0), tokenizer_file).count() == 0
