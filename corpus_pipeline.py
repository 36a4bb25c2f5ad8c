"""From raw documents to token files: judge, deduplicate, decontaminate, mix, encode.

``STAGES`` are applied in order. Each takes the session, the documents that the stage
before kept, and the folder of all tables; all but the last return the columns they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.decontamination import benchmark_passages
from sitepulse.llm.near_duplicates import near_duplicate_groups
from sitepulse.llm.quality_rules import quality_rules
from sitepulse.llm.source_mix import mix
from sitepulse.llm.token_files import read_token_files, write_token_files
from sitepulse.sources.storage import Scratch


def _whole(docs: DataFrame) -> DataFrame:
    """What stages judge by, and the ``whole`` row, whose columns can't clash with a stage's own."""
    return docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("whole"))


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that base limits or calibrated rules reject."""
    judged = quality_rules(_whole(docs), spark.read.parquet(f"{tables}/labels.parquet"), carry=["whole"])
    return judged.where("kept").select("whole.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document.

    Texts are near-duplicates if their sets of five-word shingles overlap by 80 %. Rows
    without an id can't be told apart and all stay.
    """
    copies = near_duplicate_groups(docs, shingle=5, percent=80).where("NOT kept").select("doc_id")
    single = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(docs.where("doc_id IS NULL"))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents of which a twentieth or more are passages of test items."""
    found = benchmark_passages(_whole(docs), spark.read.parquet(f"{tables}/benchmark.parquet"), carry=["whole"])
    return found.where("NOT contaminated").select("whole.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of all words; longer ones are likelier."""
    taken = mix(_whole(docs), carry=["whole"], doc_weight=F.sqrt(F.length("text"))).where("copies > 0")
    return taken.select("whole", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("whole.*")


def token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as token files; returns each document's place, length and checksum."""
    folder, manifest = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(folder, manifest)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mix", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on the stored output of the one before."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(f"stage-{number}", stage(spark, docs, tables))
    return docs
