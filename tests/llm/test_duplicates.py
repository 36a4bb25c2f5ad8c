"""Near-duplicates and repeated passages against plain comparisons of all documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitepulse.llm.near_duplicates import bands_for, least_matches, near_duplicate_groups
from sitepulse.llm.repeated_passages import without_repeated_passages
from tests.llm.texts import SCHEMA, sentence, words


def _edited(draw: random.Random, text: str, edits: int) -> str:
    parts = text.split()
    for _ in range(edits):
        parts[draw.randrange(len(parts))] = f"new{draw.randrange(10**6)}"
    return " ".join(parts)


def _components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    def shingles(text):
        w = words(text, lower=True)
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()

    sets, component = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    texts = [sentence(draw, 120) for _ in range(20)]
    texts += [_edited(draw, texts[0], draw.randrange(12)) for _ in range(60)]  # a star of closer and farther copies
    chain = texts[1]
    for _ in range(30):  # each like the one before, the ends unlike each other
        chain = _edited(draw, chain, 2)
        texts.append(chain)
    texts += [texts[2], texts[2].upper(), "a b", "A  b", "", None]
    draw.shuffle(texts)
    docs = {100 - 2 * i + 200: t for i, t in enumerate(texts)}
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs.items()], SCHEMA)
    for size, percent in ((3, 85), (5, 80)):
        rows = near_duplicate_groups(frame, size, percent).collect()
        expected = _components(docs, size, percent)
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert {r.doc_id for r in rows if r.kept} == {i for i, c in expected.items() if i == c}


def test_bands_and_bounds_hold_the_miss_probability():
    for similarity in (0.8, 0.85, 0.95):
        r = bands_for(similarity, 1e-6)
        assert (1 - similarity ** r) ** (128 // r) <= 1e-6
        bounds = least_matches(similarity, 1e-6)
        assert bounds == sorted(bounds) and bounds[-1] < 128 * similarity


def test_passages_go_where_an_earlier_document_has_them(spark):
    draw = random.Random(3)
    shared = [sentence(draw, n) for n in (13, 12, 40, 200)]
    texts = [" \n".join(draw.choices([sentence(draw, draw.randrange(30)), *shared], k=4)) for _ in range(60)]
    texts += [texts[5], "the " * 50, "the " * 30, "", None]
    docs = dict(enumerate(texts))
    first: dict[tuple, int] = {}
    for i, text in docs.items():
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs.items()], SCHEMA).orderBy(F.rand(1)).repartition(5)
    for row in without_repeated_passages(frame, ["doc_id"]).collect():
        w = words(docs[row.doc_id])
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < row.doc_id for j in range(k, k + 13)}
        assert row.kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
