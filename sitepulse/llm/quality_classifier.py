"""Quality classifier: a factorisation machine over hashed words, figures of a text's structure, and metadata.

Every feature has a weight and a short vector. Besides the weighted sum of its features, a
text scores the products of all feature pairs, each weighted by the dot product of their
vectors. The sum over pairs equals half of (square of the sum - sum of the squares), so
its cost grows with the number of features, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow, shipped

BUCKET_BITS = 14
FACTORS = 8
#: Figures of a text, each about 0 to 1, that follow the word buckets.
STRUCTURE = ["capitals", "digits", "punctuation", "length of words", "distinct words", "words said twice in a row",
             "words a line", "amount of words"]
FEATURES = (1 << BUCKET_BITS) + len(STRUCTURE)


def _class(test) -> bytes:
    return bytes(bool(test(c)) for c in range(256))


_CLASSES = [_class(lambda c: 0x41 <= c <= 0x5A), _class(lambda c: 0x30 <= c <= 0x39),
            _class(lambda c: 0x21 <= c <= 0x7E and not chr(c).isalnum()), _class(lambda c: c == 0x0A)]


@dataclass
class Features:
    """Features of several texts, one text after the other; text i has those from ``first[i]`` to ``first[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


def features(texts: pa.Array, metadata: pa.Array | None = None) -> Features:
    """Share of each hashed word (as a root, of unit length together), then the structure figures and metadata.

    ``metadata`` lists the buckets of each text's metadata, as many for every text.
    """
    w = W.split(texts)
    n = len(w.first) - 1
    known = np.zeros(0, np.int64) if metadata is None else metadata.flatten().to_numpy(zero_copy_only=False)
    known = known.reshape(n, len(known) // max(n, 1))
    fixed = len(STRUCTURE) + known.shape[1]
    words, owner = np.diff(w.first), w.owner()
    code, place = W.indexed((owner << BUCKET_BITS) + (w.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    text, bucket = code >> BUCKET_BITS, code & ((1 << BUCKET_BITS) - 1)
    share = np.sqrt(np.bincount(place, minlength=len(code)) / np.maximum(words[text], 1))

    def total(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    raw = w.data.tobytes()
    capitals, digits, punctuation, breaks = (
        total(np.frombuffer(raw.translate(c), np.uint8).astype(np.int64), w.bounds) for c in _CLASSES)
    letters = np.maximum(total(w.end - w.start, w.first), 1)
    again = np.zeros(len(w.hashes), bool)
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])
    some = np.maximum(words, 1)
    figures = np.stack([capitals / letters, digits / letters, punctuation / letters, np.minimum(letters / some / 20, 2),
                        np.bincount(text, minlength=n) / some, total(again, w.first) / some,
                        np.minimum(words / (breaks + 1) / 100, 2), np.log1p(words) / 10], 1)
    size = np.bincount(text, minlength=n) + fixed
    first = np.concatenate([[0], np.cumsum(size)])
    index, value = np.empty(first[-1], np.int64), np.empty(first[-1])
    at = np.arange(len(code)) + text * fixed  # room for the figures and metadata of the texts before
    index[at], value[at] = bucket, share
    tail = first[1:, None] - fixed + np.arange(fixed)
    places = np.broadcast_to((1 << BUCKET_BITS) + np.arange(len(STRUCTURE)), figures.shape)
    index[tail], value[tail] = np.hstack([places, known]), np.hstack([figures, np.ones(known.shape)])
    return Features(index, value, first)


class FactorisationMachine:
    """Weights and vectors of all features, fitted by stochastic gradient steps of adaptive length."""

    def __init__(self, seed: int = 0, metadata: Sequence[str] = ()):
        self.metadata = list(metadata)  # columns that it looks at besides the text
        self.bias = np.zeros(1)
        self.weights = np.zeros(FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (FEATURES, FACTORS))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The score before squashing, and the weighted sum of vectors, of each text."""
        starts, scaled = x.first[:-1], self.vectors[x.index] * x.value[:, None]
        summed = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (summed ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, starts) + pairs, summed

    def probability(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, steps: int = 2000, batch: int = 64, rate: float = 0.05) -> None:
        squares = [np.full_like(p, 1e-6) for p in (self.bias, self.weights, self.vectors)]
        draw = np.random.default_rng(1)
        for _ in range(max(4, steps * batch // max(len(labels), 1))):
            order = draw.permutation(len(labels))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                part = _taken(x, chosen)
                score, summed = self._sums(part)
                off = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
                pull = np.repeat(off, np.diff(part.first)) * part.value
                used, place = W.indexed(part.index)
                near = np.repeat(summed, np.diff(part.first), 0) - self.vectors[part.index] * part.value[:, None]
                slopes = (off.sum(keepdims=True), np.bincount(place, pull),
                         np.stack([np.bincount(place, pull * near[:, f]) for f in range(FACTORS)], 1))
                for value, square, slope, at in zip((self.bias, self.weights, self.vectors), squares, slopes,
                                                    (slice(None), used, used)):
                    square[at] += slope ** 2
                    value[at] -= rate * slope / np.sqrt(square[at])


def _taken(x: Features, rows: np.ndarray) -> Features:
    size = np.diff(x.first)[rows]
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(x.first[rows] - first[:-1], size) + np.arange(first[-1])
    return Features(x.index[at], x.value[at], first)


def _buckets(metadata: Sequence[str]) -> Column:
    """Bucket of each metadata column's value, hashed with the column's name. NULL is a value like any other."""
    hashed = (F.xxhash64(F.lit(c), F.col(c).isNull(), F.col(c).cast("string")) for c in metadata)
    return F.array(*(F.shiftrightunsigned(h, 64 - BUCKET_BITS) for h in hashed)).cast("array<long>").alias("metadata")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        x = features(batch.column("text"), batch.column("metadata"))
        cuts = x.first[1:-1]
        yield pa.RecordBatch.from_pydict({
            "quality": batch.column("quality"), "draw": batch.column("draw"),
            "index": pa.array([p.astype("<i4").tobytes() for p in np.split(x.index, cuts)], pa.binary()),
            "value": pa.array([p.astype("<f4").tobytes() for p in np.split(x.value, cuts)], pa.binary())})


def _fit(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("index", "ascending")])  # the same order in every run
    index, value = (rows.column(c).to_pylist() for c in ("index", "value"))
    x = Features(np.frombuffer(b"".join(index), "<i4").astype(np.int64), np.frombuffer(b"".join(value), "<f4").astype(float),
                 np.concatenate([[0], np.cumsum([len(i) // 4 for i in index])]))
    machine = FactorisationMachine()
    machine.fit(x, rows.column("quality").to_numpy())
    return pa.table({"bias": machine.bias, "weights": [machine.weights.tobytes()], "vectors": [machine.vectors.tobytes()]})


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, text: str = "text",
                metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Learn what ``labels`` (doc_id, quality) calls good (1) and bad (0) from the texts of ``docs``.

    At most ``sample`` labelled documents are used, drawn by a hash of their id; they fit
    into one task. Labels other than 0 and 1 and NULLs are left out, as are documents
    without an id. Without any label, every text scores 0.5. The columns ``metadata`` are
    learnt from as well, as categories; scoring then needs them too.
    """
    drawn = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .withColumn("draw", F.xxhash64("doc_id")).orderBy("draw", "doc_id").limit(sample))
    marked = docs.select("doc_id", F.col(text).alias("text"), _buckets(metadata)).join(F.broadcast(drawn), "doc_id")
    described = map_arrow(marked.select("text", "metadata", "quality", "draw"), _describe,
                          "quality int, draw long, index binary, value binary")
    fitted = shipped(described).groupBy().applyInArrow(_fit, "bias double, weights binary, vectors binary").first()
    machine = FactorisationMachine(metadata=metadata)
    if fitted:
        machine.bias = np.array([fitted["bias"]])
        machine.weights = np.frombuffer(fitted["weights"])
        machine.vectors = np.frombuffer(fitted["vectors"]).reshape(FEATURES, FACTORS)
    else:
        machine.vectors[:] = 0
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` with ``score``, the probability that its text is good.

    The whole text is looked at, and the metadata columns that ``machine`` was fitted with,
    nothing else. NULL texts are scored as empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("text", "metadata")}
            x = features(batch.column("text"), batch.column("metadata"))
            yield pa.RecordBatch.from_pydict(columns | {"score": machine.probability(x)})

    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(*(F.col(c).alias(h) for h, c in held.items()), F.col(text).alias("text"),
                       _buckets(machine.metadata))
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.drop("text", "metadata").schema)
    return map_arrow(rows, run, f"{kinds}score double").select(*(F.col(h).alias(c) for h, c in held.items()), "score")
