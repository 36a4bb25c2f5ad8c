"""Drawing documents that look like a target: importance resampling on hashed word runs.

Words, and pairs of words, fall into buckets by their CRC. A bucket's gain is the
logarithm of how much more common it is in the target than in the documents. A
document's weight is the mean gain of its features; random noise is added to it, and
the highest sums are drawn, which samples without replacement by weight.

Every word whose share of all words is at least 1 / ``HEAD`` is frequent in some slice
of the text, so the frequent ones are found without counting the rest. Tasks receive
their CRC states, from which the CRC of a pair goes on, and the buckets of frequent
pairs. All other words and pairs are hashed directly. Bucket counts are exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.ordering import rank_within_groups
from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow
from sitepulse.sources.storage import Scratch

#: Frequent words and pairs that tasks know beforehand, at most.
HEAD = 20_000


def _runs(w: W.Words, longest: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(words in a run, hash of each run, its first word) for runs of one word and up to ``longest``."""
    return [(1, w.hashes, np.arange(len(w.hashes)))] + [(n, *W.runs(w.hashes, w.first, n)) for n in range(2, longest + 1)]


def _frequent(longest: int):
    """Words and pairs that make up 1 / HEAD of a slice's runs of their length, with their count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            w = W.split(batch.column("text"), W.ALNUM_LOWER)
            for n, hashes, at in _runs(w, min(longest, 2)):
                distinct, place = W.indexed(hashes)
                some, count = np.empty(len(distinct), np.int64), np.bincount(place, minlength=len(distinct))
                some[place] = at
                often = np.flatnonzero(count * HEAD >= len(hashes))
                yield pa.RecordBatch.from_pydict({"count": count[often], "run": pa.array(
                    [b" ".join(w.data[w.start[i]:w.end[i]].tobytes() for i in range(a, a + n)).decode()
                     for a in some[often].tolist()], pa.string())})
    return run


@dataclass
class Head:
    """Frequent words by hash with their CRC states, and frequent pairs with their buckets."""

    words: np.ndarray
    states: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, runs: list[str], buckets: int) -> Head:
        w = W.split(pa.array(runs, pa.string()), W.ALNUM_LOWER)
        crc = np.array([zlib.crc32(r.encode()) for r in runs], np.int64)
        single = np.diff(w.first) == 1
        words, states = w.hashes[w.first[:-1][single]], crc[single]
        hashes, at = W.runs(w.hashes, w.first, 2)
        a, b = np.argsort(words), np.argsort(hashes)
        return cls(words[a], states[a], hashes[b], crc[w.owner()[at]][b] % buckets)


def _known(hashes: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash in a sorted ``table``, else -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return np.where(table[place] == hashes, values[place], -1)


def features(w: W.Words, head: Head, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every run of up to ``longest`` words."""
    def word(i: int) -> bytes:
        return w.data[w.start[i]:w.end[i]].tobytes()

    owner, found = w.owner(), []
    states = np.empty(0, np.int64)  # CRC of each word alone, from which longer runs go on
    for n, hashes, at in _runs(w, longest):
        distinct, place = W.indexed(hashes)
        some = np.empty(len(distinct), np.int64)
        some[place] = at
        bucket = _known(distinct, head.words, head.states) if n == 1 else \
            _known(distinct, head.pairs, head.buckets) if n == 2 else np.full(len(distinct), -1)
        tail = np.flatnonzero(bucket < 0)
        if n == 1:
            bucket[tail] = [zlib.crc32(word(i)) for i in some[tail].tolist()]
            states = bucket[place]
            bucket = bucket % buckets
        else:
            bucket[tail] = [reduce(lambda crc, i: zlib.crc32(b" " + word(i), crc), range(i + 1, i + n), int(states[i])) % buckets
                            for i in some[tail].tolist()]
        found.append((owner[at], bucket[place]))
    return np.concatenate([o for o, _ in found]), np.concatenate([b for _, b in found])


def _tally(head: Head, longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in W.slices(batches):
            total += np.bincount(features(W.split(batch.column("text"), W.ALNUM_LOWER), head, longest, buckets)[1],
                                 minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full, "n": total[full]})
    return run


def bucket_totals(texts: DataFrame, head: Head, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    sums = map_arrow(texts, _tally(head, longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row per bucket
        total[bucket] = n
    return total


def _weigh(head: Head, longest: int, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            w = W.split(batch.column("text"), W.ALNUM_LOWER)
            owner, bucket = features(w, head, longest, len(gains))
            n, total = np.bincount(owner, minlength=len(batch)), np.zeros(len(batch), np.int64)
            np.add.at(total, owner, gains[bucket])
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": np.diff(w.first), "n_features": n,
                                                        "weight": total // np.maximum(n, 1)})
    return run


def draw_like(docs: DataFrame, target: DataFrame, carry: list[str], longest: int = 1, buckets: int = 10_000,
              percent: int = 10, least: int = 20, seed: int = 2024, text: str = "text") -> DataFrame:
    """Draw ``percent`` of the rows of ``docs`` (doc_id, text), likelier the more they resemble ``target`` (text).

    Words are lower-cased runs of letters, digits and non-ASCII characters; features are
    all runs of 1 to ``longest`` words. Returns the columns ``carry`` of every row with
    ``n_words``, ``n_features``, ``weight`` (in thousandths, rounded down), ``score`` (weight
    and noise) and ``rank``, from 1 for the highest score; NULL for rows that are not drawn.
    Only texts of ``least`` words or more count and can be drawn.

    The noise hangs on ``seed`` and ``doc_id`` alone, so reruns agree. Equal scores are
    ranked by ``doc_id``. NULL and empty texts have no features and weight 0. Rows without
    a ``doc_id`` have no score. Repeated rows are drawn each for itself.
    """
    scratch = Scratch(docs.sparkSession, "importance")
    texts, wanted = (df.select(F.col(text).alias("text")) for df in (docs, target))
    often = map_arrow(texts, _frequent(longest), "count long, run string").groupBy("run").agg(F.sum("count").alias("count"))
    head = Head.of([r.run for r in often.orderBy(F.desc("count"), "run").limit(HEAD).collect()], buckets)
    s, t = (bucket_totals(df, head, longest, buckets) for df in (texts, wanted))
    gains = np.array([math.floor(1000 * math.log((b + 1.0) * (s.sum() + float(buckets)) / ((a + 1.0) * (t.sum() + float(buckets)))))
                      for a, b in zip(s.tolist(), t.tolist())], np.int64)

    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(*(F.col(c).alias(h) for h, c in held.items()), F.col("doc_id").alias("id"),
                       F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    weighed = map_arrow(rows, _weigh(head, longest, gains), f"{schema}, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    unit = (F.conv(digits, 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = scratch.save("scored", weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(unit)))))

    able = scored.where((F.col("n_words") >= least) & F.col("score").isNotNull())
    places = rank_within_groups(able.select(F.lit(0).alias("all"), "row", "id", "score"), "all",
                                [F.desc("score"), "id", "row"], "rank")
    drawn = places.where(F.col("rank") <= able.count() * percent // 100).select("row", F.col("rank").cast("long"))
    return scored.join(drawn, "row", "left").select(
        *(F.col(h).alias(c) for h, c in held.items()), "n_words", "n_features", "weight", "score", "rank")
