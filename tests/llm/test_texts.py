"""Quality rules, decontamination, language model, classifier and token files against plain computations."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm import decontamination
from sitepulse.llm.decontamination import benchmark_passages
from sitepulse.llm.language_model import score_texts
from sitepulse.llm.quality_classifier import FactorisationMachine, features, fit_quality, score_quality
from sitepulse.llm.quality_rules import RULES, _tail, cutoffs, quality_rules
from sitepulse.llm.token_files import Encoder, read_token_files, write_token_files
from tests.llm.texts import LOWER, ODD, SCHEMA, odd_documents, sentence, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)


def test_rule_counts(spark):
    texts = [*ODD, "a b c a b c x", "a a a a", "l 1\nl 1\n \n \nl 1 ", "x# $y %% |", "b c d\ta b c d e f b c d"]
    for row in quality_rules(_frame(spark, texts), spark.createDataFrame([], "doc_id long, quality int"), ["doc_id"]).collect():
        text, w = texts[row.doc_id] or "", words(texts[row.doc_id])
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        again = {j for i, x in enumerate(windows) if windows.count(x) > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), sum(text.count(c) for c in "#*$%&|<>"))
        assert row.base_failed and not row.kept


def test_binomial_tail(spark):
    for k, n, rate in ((0, 50, 0.02), (3, 400, 0.01), (40, 9000, 0.005)):
        exact = sum(math.comb(n, j) * rate ** j * (1 - rate) ** (n - j) for j in range(k + 1))
        assert math.isclose(spark.range(1).select(_tail(f"{k}L", f"{n}L", rate)).first()[0], math.log(exact), rel_tol=1e-9)


def test_cutoffs_spare_good_documents(spark):
    # Made-up counts: bad documents are full of symbols; one language has too few labels to prove anything.
    rows = [(i, "en" if i % 50 else "fr", 100, 500, 90 if i % 10 == 0 else i % 3, 0, 10, 0, 0) for i in range(1, 20_001)]
    counts = spark.createDataFrame(rows, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
                                         "n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long")
    labels = counts.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    chosen = {r.stratum: r.limits for r in cutoffs(counts, labels).collect()}
    assert set(chosen) == {"en"} and set(chosen["en"]) == {"symbols per word"}
    assert chosen["en"]["symbols per word"] == max(c for c in RULES["symbols per word"][2] if c < 0.9)


def test_few_hundred_labels_allow_cutoffs(spark):
    # Made-up counts: per language 300 to 500 good labels and 40 bad ones, half full of symbols, half of capitals.
    rows = [(1000 * k + i, lang, 100, 500, 90 if i < 20 else i % 3, 300 if 20 <= i < 40 else i % 20, 10, 0, 0)
            for k, (lang, n) in enumerate({"de": 300, "es": 400, None: 500, "few": 50}.items()) for i in range(n + 40)]
    counts = spark.createDataFrame(rows, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
                                         "n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long")
    labels = counts.select("doc_id", (F.col("doc_id") % 1000 >= 40).cast("int").alias("quality"))
    chosen = {r.stratum: r.limits for r in cutoffs(counts, labels).collect()}
    assert chosen == dict.fromkeys(["de", "es", None], {"symbols per word": 0.5, "capital letters": 0.5})


def test_rules_together_spare_good_documents(spark):
    # Made-up counts: each of two rules alone would reject 3 % of the good documents, both together 6 %.
    rows = [(i, "en", 100, 500, 90 if i % 100 < 3 or i >= 9000 else 0, 300 if 3 <= i % 100 < 6 or i >= 14_000 else 0, 10, 0, 0)
            for i in range(19_000)]
    counts = spark.createDataFrame(rows, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
                                         "n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long")
    labels = counts.select("doc_id", (F.col("doc_id") < 9000).cast("int").alias("quality"))
    assert [len(r.limits) for r in cutoffs(counts, labels).collect()] == [1]


@pytest.mark.parametrize("part", [decontamination.PART_BYTES, 300])
def test_test_items_are_found_as_windows(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_BYTES", part)  # small parts: every document is scanned several times
    draw = random.Random(9)
    items = {f"i{k}": sentence(draw, n, 30) for k, n in enumerate((40, 25, 13, 14, 5, 1, 0, 30))}
    items |= {"copy": items["i0"], "part": " ".join(items["i1"].split()[:20])}
    pieces = [" ".join(items[k].split()[a:b]) for k in ("i0", "i1", "i3", "i4", "i7") for a, b in ((0, 13), (2, 14), (3, 30))]
    texts = ["! ".join([sentence(draw, draw.randrange(80), 3000), *draw.sample(pieces, 2), sentence(draw, 9, 30)]).upper()
             for _ in range(80)] + ["", None]
    windows = [(k, tuple(w[i:i + n])) for k, t in items.items() if (w := t.split()) for n in [min(13, len(w))]
               for i in range(len(w) - n + 1)]
    frame = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for row in benchmark_passages(_frame(spark, texts), frame, ["doc_id"], cut=True).collect():
        w = (texts[row.doc_id] or "").translate(LOWER).replace("!", " ").split()
        found = [(k, i, len(x)) for k, x in windows for i in range(len(w)) if tuple(w[i:i + len(x)]) == x]
        hit = {j for _, i, n in found for j in range(i, i + n)}
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted({k for k, _, _ in found}))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
        left = (row.clean_text or "").translate(LOWER).replace("!", " ").split()
        assert left == [x for j, x in enumerate(w) if j not in hit]


def test_language_model_equals_its_formula(spark):
    draw = random.Random(2)
    texts = [sentence(draw, draw.randrange(40), 25) for _ in range(40)] + ["Unseen w1", "", None]
    train = [i for i in range(len(texts)) if i % 3]
    tokens = [[*words(t, lower=True), None] for t in texts]
    single = Counter(t for i in train for t in tokens[i])
    pairs = Counter(p for i in train for p in zip(tokens[i], tokens[i][1:]))
    total, known, prior = sum(single.values()), len(single), 7.0
    alone = lambda t: (single[t] + 0.5) / (total + 0.5 * (known + 1))
    for row in score_texts(_frame(spark, texts), F.col("doc_id") % 3 != 0, ["doc_id"], prior=prior).collect():
        t = tokens[row.doc_id]
        base = sum(math.log10(alone(x)) for x in t)
        score = math.log10(alone(t[0])) + sum(
            math.log10((pairs[h, x] + prior * alone(x)) / (single[h] + prior)) for h, x in zip(t, t[1:]))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(single[x] > 0 for x in t), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)


def test_pair_sum_equals_all_pairs():
    machine, x = FactorisationMachine(4), features(pa.array(["b a a c", "", "Z"]))
    for i, score in enumerate(machine._sums(x)[0]):
        part = slice(x.first[i], x.first[i + 1])
        scaled = machine.vectors[x.index[part]] * x.value[part, None]
        assert math.isclose(score, sum(a @ b for k, a in enumerate(scaled) for b in scaled[:k]), abs_tol=1e-12)


def test_classifier_on_texts_it_has_not_seen(spark):
    draw = random.Random(8)
    texts = [sentence(draw, 80) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(draw, 80).split()) for i in range(600)]
    docs = _frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id < 400")), ["doc_id"]).where("doc_id >= 400")
    assert scored.where((F.col("score") >= 0.3) != (F.col("doc_id") % 3 != 0)).count() <= 4


def test_classifier_learns_from_metadata(spark):
    draw = random.Random(5)
    docs = _frame(spark, [sentence(draw, 40) for _ in range(600)]).withColumn(
        "licence", F.when(F.col("doc_id") % 3 == 0, "none").when(F.col("doc_id") % 3 == 1, "open"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    machine = fit_quality(docs, labels.where("doc_id < 400"), metadata=["licence"])
    scored = score_quality(docs, machine, ["doc_id"]).where("doc_id >= 400")
    assert scored.where((F.col("score") >= 0.5) != (F.col("doc_id") % 3 != 0)).count() <= 4


def test_token_files_hold_what_the_tokenizer_says(spark):
    tokenizer, at = Tokenizer.from_file(TOKENIZER), 0
    docs = odd_documents(spark)
    rows = read_token_files(*write_token_files(docs.repartition(4), TOKENIZER)).orderBy("start").collect()
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_encoding_by_words_equals_whole_texts():
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), Encoder(TOKENIZER)
    texts = pa.array([*ODD, "don't 'Street I'LL it's.", "a\u0301 \u0301x e\u0301.\u0338", "x….\u2003\u3000y\x1c\x85z", "İ K", "12.5,3"])
    for part in (texts, texts.slice(3, 9)):
        ids, first = encoder.encode(part, 1)
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == \
            [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in part.to_pylist()]
