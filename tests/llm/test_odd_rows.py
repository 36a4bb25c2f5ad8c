"""Every operator returns one row per row on empty tables, odd texts and clashing column names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitepulse.llm.decontamination import benchmark_passages
from sitepulse.llm.language_model import score_texts
from sitepulse.llm.near_duplicates import near_duplicate_groups
from sitepulse.llm.quality_classifier import fit_quality, score_quality
from sitepulse.llm.quality_rules import quality_rules
from sitepulse.llm.repeated_passages import without_repeated_passages
from sitepulse.llm.source_mix import mix
from sitepulse.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import ODD, odd_documents

CARRY = ["doc_id", "n_words", "kept", "score"]


def _labels(spark):
    return spark.createDataFrame([(0, 1), (1, None), (5, 0), (5, 0)], "doc_id long, quality int")


def _items(spark):
    return spark.createDataFrame([("a", "one"), ("b", None), (None, "two words"), ("c", "")], "item_id string, text string")


def _tokens(docs):
    return read_token_files(*write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


OPERATORS = {
    "near-duplicates": lambda s, d: near_duplicate_groups(d),
    "quality rules": lambda s, d: quality_rules(d, _labels(s), ["doc_id", "id", "size"]),
    "decontamination": lambda s, d: benchmark_passages(d, _items(s), ["doc_id", "id", "size"], cut=True),
    "language model": lambda s, d: score_texts(d, F.col("doc_id") > 2, ["doc_id", "id", "size"]),
    "token files": lambda s, d: _tokens(d),
    "repeated passages": lambda s, d: without_repeated_passages(d, ["doc_id", "id", "size"]),
    "source mix": lambda s, d: mix(d, ["doc_id", "id", "score"]),
    "quality classifier": lambda s, d: score_quality(d, fit_quality(d, _labels(s)), ["doc_id", "id", "size"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_per_row(spark, name):
    docs = odd_documents(spark)
    rows = OPERATORS[name](spark, docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(ODD)), 3])
    if "id" in rows[0].__fields__:
        assert {r.id for r in rows} == {"own"}
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0
