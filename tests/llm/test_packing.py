import os
import random
import zlib

import numpy as np
import pytest
from tables import documents, odd_documents, words
from tokenizers import Tokenizer

from stockyard.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, window):
    """Every sequence is filled from 0 without gaps and none is longer than the window; returns the share filled."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= window
    return sum(r.length for r in rows) / window / len(sequences)


@pytest.mark.parametrize("lengths", [[2048] * 5, [1], list(range(1, 2049)) * 3, [700] * 100 + [648] * 100, [1500] * 50, [3] * 5000])
def test_pieces_are_packed_without_loss(spark, lengths):
    rows = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(5)).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    full = check(rows, 2048)
    if len(lengths) == 3 * 2048:
        assert full > 0.98


def test_least_squares_meets_its_conditions():
    draw = np.random.default_rng(1)
    for _ in range(5):
        a, b = draw.random((12, 30)), draw.normal(size=12)
        x = packing.nonnegative_least_squares(a, b)
        pull = a.T @ (b - a @ x)
        assert (x >= 0).all() and (pull < 1e-6).all() and np.abs(pull[x > 0]).max(initial=0) < 1e-6


def test_ids_are_those_of_the_tokenizer(spark, scratch):
    tokenizer = Tokenizer.from_file(FILE)
    texts = ["It's a Test,\nwith\ttabs  and Ünïcode ΣΑΣ 123", "<|endoftext|> x", " ".join(words(1, 3000)), None, "", " a b\r\nc"]
    docs = documents(spark, texts).union(odd_documents(spark, scratch).selectExpr("100 + doc_id", "text", "lang", "source", "n_chars"))
    pieces = packing.token_pieces(docs.where("doc_id IS NOT NULL"), FILE, window=512).collect()
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.where("doc_id IS NOT NULL").collect()}
    for r in pieces:
        ids = want[r.doc_id]
        assert r.doc_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length]
    assert sum(r.length for r in pieces if r.doc_id < 100) == sum(len(want[i]) for i in range(len(texts)))
    assert packing.pack(packing.token_pieces(docs.limit(0), FILE)).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts():
    """Random strings, made up from signs that tokenizers treat specially."""
    draw, parts = random.Random(1), [*"aAbZé́ß \n\t\r\x0b\x00 ​　\x85.,!-'\"09_İſKﬁ中😀#@", "the ", "Hello, ", "don't "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5_000)]
    whole = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as f:
        found = packing.WordIds(f.read())(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
