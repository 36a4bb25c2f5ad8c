"""Packing into sequences against the plain tokenizer and plain Python."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitepulse.llm.packing import hilbert_key, pack
from tests.llm.texts import ODD, SCHEMA, odd_documents, sentence

# made-up texts around the places where byte-level tokens begin
SPACES = ["a  b", " lead", "trail ", "tab\t x", "a b c", "　 x 　", "é é à b", "don't we'll ' s", "a <|endoftext|> b",
          "x<|endoftext|>y z", "1 2  3\n 4 \n5", "… “q” – z", "  a  b", "日本 語 x", "a\x1cb \x1c c", "😀 😀b"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pieces(docs, tokenizer, **options):
    return pack(docs, tokenizer, carry=["doc_id"], **options).collect()


def test_pieces_hold_each_token_once(spark, tokenizer):
    draw = random.Random(5)
    texts = [*ODD, *SPACES, *(sentence(draw, draw.choice([3, 40, 900]), 300) for _ in range(60))]
    rows = _pieces(spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA), tokenizer, length=64)
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0], text
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences)))
    short = [n for n in sequences.values() if n != 64]
    assert len(short) < 7 and all(n & (n - 1) == 0 for n in short)


def test_odd_rows(spark, tokenizer):
    docs = odd_documents(spark)
    rows = pack(docs, tokenizer, carry=["doc_id", "id", "size"]).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD))) and {r.id for r in rows} == {"own"}
    assert pack(docs.limit(0), tokenizer, carry=["doc_id"]).count() == 0


@pytest.mark.parametrize("dimensions, places", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_passes_each_point_once_in_single_steps(dimensions, places):
    points = np.array(list(product(range(1 << places), repeat=dimensions))).T
    keys = hilbert_key(points, places)
    assert sorted(keys) == list(range(points.shape[1]))
    assert (np.abs(np.diff(points[:, np.argsort(keys)])).sum(0) == 1).all()


def test_similar_documents_lie_side_by_side(spark, tokenizer):
    draw = random.Random(2)
    topics = [[f"t{k}x{i}" for i in range(60)] for k in range(6)]  # made-up vocabularies without a common word
    rows = [(i, " ".join(draw.choice(topics[i % 6]) for _ in range(200)), None, None, None) for i in range(120)]
    pieces = sorted(_pieces(spark.createDataFrame(rows, SCHEMA), tokenizer), key=lambda r: (r.sequence_id, r.offset))
    order = [r.doc_id for r in pieces if r.start == 0]
    same = sum(a % 6 == b % 6 for a, b in zip(order, order[1:]))
    assert same > 60  # a random order has about 20
