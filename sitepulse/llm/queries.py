"""The corpus operators applied to whole tables.

Each function takes the session and a folder of Parquet tables, and returns one
row per input row. ``documents`` holds (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.conversations import render_conversations
from sitepulse.llm.decontamination import benchmark_passages
from sitepulse.llm.importance import draw_like
from sitepulse.llm.language_model import score_texts
from sitepulse.llm.near_duplicates import near_duplicate_groups
from sitepulse.llm.packing import pack
from sitepulse.llm.quality_classifier import fit_quality, score_quality
from sitepulse.llm.quality_rules import quality_rules
from sitepulse.llm.repeated_passages import without_repeated_passages
from sitepulse.llm.source_mix import mix
from sitepulse.llm.token_files import read_token_files, write_token_files
from sitepulse.llm.url_filters import filter_urls, site_rules, unwanted_rules
from sitepulse.llm.whitening import whiten


def _fold() -> Column:
    """One of five parts that a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 % overlap."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle=3, percent=85)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of all documents, and whether base limits and calibrated rules keep them."""
    return quality_rules(spark.read.parquet(f"{tables}/documents.parquet"),
                         spark.read.parquet(f"{tables}/labels.parquet"), carry=["doc_id"])


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents, as counts and a digest of the items found."""
    found = benchmark_passages(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token files, read back: place, length and checksum of each document's ids."""
    folder, manifest = write_token_files(spark.read.parquet(f"{tables}/documents.parquet"),
                                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(folder, manifest)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document; longer ones are likelier."""
    taken = mix(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"], doc_weight=F.sqrt(F.length("text")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All logged conversations without their earlier snapshots, rendered for chat training."""
    return render_conversations(spark.read.parquet(f"{tables}/conversations.parquet"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether site rules and unwanted host words let each page in."""
    sites = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rules = site_rules(spark, sites).union(unwanted_rules(spark))
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules, carry=["page_id"])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the 13-word passages that earlier documents have, as counts and a digest."""
    left = without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"), carry=["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely all documents are under a model learnt from four fifths of them."""
    held_out = _fold() == 1
    scored = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), train=~held_out, carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely all documents are of good quality, learnt from the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = _fold() == 0
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)), carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of 1024-token sequences: place, length and checksum of each piece."""
    pieces = pack(spark.read.parquet(f"{tables}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), carry=["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the test items."""
    drawn = draw_like(*(spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark")), carry=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on up to 16 components of equal variance."""
    white = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"), carry=["vec_id"])
    return white.withColumn("deviation", F.col("deviation").cast("long"))
