"""Drawing documents like a target against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sitepulse.llm import importance
from sitepulse.llm.importance import draw_like
from tests.llm.texts import LOWER, ODD, SCHEMA, odd_documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain(docs: dict, target: list, longest: int, buckets: int) -> dict:
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs.items()}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    size, wanted = sum(s.values()), sum(t.values())
    rows = {}
    for i, (words, f) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in f]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows[i] = [words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[:len(able) // 10], 1):
        rows[i][4] = rank
    return rows


@pytest.mark.parametrize("longest, head", [(1, 20_000), (2, 20_000), (3, 50)])
def test_draw_equals_plain_python(spark, monkeypatch, longest, head):
    monkeypatch.setattr(importance, "HEAD", head)  # with a short head most words are in the tail
    draw = random.Random(longest)
    texts = dict(enumerate([*ODD, *(sentence(draw, draw.randrange(5, 90), draw.choice([50, 4000])) + " É-b" for _ in range(300))]))
    target = [sentence(draw, 60, 50), None, "", sentence(draw, 500, 900)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA).repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    rows = draw_like(docs, items, ["doc_id"], longest=longest, buckets=1000).collect()
    assert {r.doc_id: list(r)[1:] for r in rows} == _plain(texts, target, longest, 1000)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([("One two",), (None,)], "text string")
    rows = draw_like(docs.union(docs.limit(1).selectExpr("NULL", *docs.columns[1:])), items, ["doc_id", "score"], least=0).collect()
    assert len(rows) == len(ODD) + 2 and sum(r.rank is not None for r in rows) == 1
    assert draw_like(docs.limit(0), items, ["doc_id"]).count() == 0
    assert draw_like(docs, items.limit(0), ["doc_id"]).count() == len(ODD) + 1
