"""Packed sequences against plain encoding. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import packing, token_files

SCHEMA = "doc_id bigint, text string, part int, open string, sequence_id bigint"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts():
    rng = random.Random(5)
    words = ["the", "The", "émigré,", "it's", "don't.", "3.14", "x\ny", "a b", "ét", "<|endoftext|>",
             "\x1f", "''s", "!?", "日本語", "'re,", "tab\tbed", "?\n\n!"]
    drawn = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300, 2500]))) for _ in range(120)]
    return drawn + [None, "", " ", "\n", drawn[0], drawn[0]]


@pytest.mark.parametrize("size, partitions", [(2048, 1), (64, 5), (64, 130)])
def test_pieces_hold_every_id_once_without_padding(spark, tokenizer, size, partitions):
    rows = [(k if k % 7 else None, text, 0, "", 1) for k, text in enumerate(texts())]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(documents, file, size).collect()

    windows, pieces = defaultdict(list), defaultdict(list)
    for row in found:
        assert row.length == len(row.ids) // 4 > 0
        windows[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.length, row.ids, row.doc_tokens))
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at == size or at < size and at & (at - 1) == 0
    assert sum(sum(n for _, n in w) < size for w in windows.values()) <= size.bit_length()

    total = 0
    for doc_id, text, *_ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        total += len(expected)
        if doc_id is not None:
            own = sorted(pieces[doc_id])
            assert np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist() == expected
            assert [p[0] for p in own] == np.cumsum([0, *[p[1] for p in own[:-1]]]).tolist()
            assert {p[3] for p in own} == {len(expected)}
    assert sum(r.length for r in found) == total


def test_a_document_that_fits_an_open_window_stays_whole():
    packer = packing.Packer(10, 2)
    for length in (6, 7, 3, 4):
        packer.add([packing.Piece(length, 0, np.zeros(length, np.uint16), length)])
    assert [[p.doc_id for p in window] for window in packer.done] == [[7, 3], [6, 4]]
    for length in (6, 7, 5):  # the last fits neither window and tops up the fuller one
        packer.add([packing.Piece(length, 0, np.zeros(length, np.uint16), length)])
    assert [(p.doc_id, len(p.ids)) for p in packer.done[-1]] == [(7, 7), (5, 3)]


def test_no_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), file).count() == 0


class Counted:
    """A tokenizer that counts the texts it is given in batches."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, *args, **options):
        return self.tokenizer.encode(*args, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("kind, file, end", [(packing.WordEncoder, "word_bpe_49k.json", 1),
                                             (token_files.Encoder, "byte_bpe_50k.json", 2)])
def test_many_new_words_are_encoded_as_one_text(kind, file, end):
    encoder = kind(os.path.join(os.environ["TOKENIZER_DIR"], file))
    counted = encoder.tokenizer = Counted(encoder.tokenizer)
    words = [f"{a}{b}{c}" for a in "bcdfghjk" for b in "aeiou" for c in ("nté", "r's", "m,", "ST", "x-y")] * 2
    for drawn, most in ((words, 20), ([*words[:7], "\x1f", "a\x1fb", "<|endoftext|>", *reversed(words), "new"], 40)):
        before, text = counted.texts, " ".join(drawn)
        ids, sizes = encoder.encode(pa.array([text, None]))
        expected = counted.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*expected, end, end] and sizes.tolist() == [len(expected) + 1, 1]
        assert counted.texts - before <= most
