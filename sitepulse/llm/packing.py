"""Packing documents into training sequences of one length, similar documents side by side.

Each document's words are hashed, projected to a few dimensions by random signs, and
placed on a Hilbert curve through that space, along which near points stay near. Laid
end to end in the order of the curve, the documents form one stream of tokens, which is
cut into sequences. Only the tokens left at the very end fall short of a sequence; they
are split into powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow, shipped
from sitepulse.llm.token_files import Encoder
from sitepulse.sources.storage import Scratch

#: Dimensions that documents are projected to, and binary places of each.
DIMENSIONS, PLACES = 4, 12
#: Bytes of text handled at once.
SLICE_BYTES = 4 << 20


class ByteEncoder(Encoder):
    """The same for byte-level tokenizers, which keep case and white space."""

    whole = ""

    def pieces(self, texts: pa.Array) -> W.Words:
        return W.spaced_pieces(texts)


@cache
def _encoder(path: str) -> ByteEncoder:
    """One encoder per worker process, which serves many tasks."""
    return ByteEncoder(path)


def project(texts: pa.Array) -> np.ndarray:
    """A point per text: its distinct words, weighed by the logarithm of their count, with random signs."""
    w = W.split(texts, W.ALNUM_LOWER)
    keys, place = W.indexed(W.mix(w.hashes + W.mix(w.owner())))  # one key per text and word
    some = np.empty(len(keys), np.int64)
    some[place] = np.arange(len(place))
    owner, weight = w.owner()[some], 1 + np.log(np.bincount(place, minlength=len(keys)))
    signs = W.mix(w.hashes[some])
    length = np.sqrt(np.maximum(np.bincount(owner, weight ** 2, len(texts)), 1))
    return np.column_stack([
        np.bincount(owner, weight * (1.0 - 2.0 * (signs >> np.uint64(k) & np.uint64(1))), len(texts)) / length
        for k in range(DIMENSIONS)])


def hilbert_key(point: np.ndarray, places: int) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``point``, whole numbers below 2**places (Skilling's method)."""
    x = point.astype(np.int64)
    for bit in range(places - 1, 0, -1):  # turn each part of the curve as its place asks
        low = (1 << bit) - 1
        for axis in x:
            inverted = axis >> bit & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(places - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(places - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _encode(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in W.slices(batches, limit=SLICE_BYTES):
            ids, first = encoder.encode(batch.column("text"), end)
            data, width = ids.tobytes(), ids.dtype.itemsize
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {
                "n": np.diff(first), "width": pa.array([width] * len(batch), pa.int32()),
                "ids": pa.array([data[a * width:b * width] for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary()),
                "point": pa.array(project(batch.column("text")).tolist(), pa.list_(pa.float64()))})
    return run


def _cut(length: int, total: int):
    """Cut each document's ids where sequences end."""
    whole = total - total % length
    ends = [whole]  # the rest, in powers of two
    for bit in range(length.bit_length(), -1, -1):
        if total - whole >> bit & 1:
            ends.append(ends[-1] + (1 << bit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "ids", SLICE_BYTES):
            rows, pieces = [], []
            for i, (begin, n, width, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("begin", "n", "width", "ids")))):
                ids = np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()
                at = begin
                while at < begin + n:
                    if at < whole:
                        sequence = at // length
                        opened = sequence * length
                        stop = opened + length
                    else:
                        place = int(np.searchsorted(ends, at, "right"))
                        sequence, opened, stop = whole // length + place - 1, ends[place - 1], ends[place]
                    stop = min(stop, begin + n)
                    rows.append(i)
                    pieces.append((at - begin, stop - at, ids[4 * (at - begin):4 * (stop - begin)], n, sequence, at - opened))
                    at = stop
            if rows:
                kept = batch.select([c for c in batch.schema.names if c.startswith("carried")]).take(pa.array(rows))
                start, size, ids, n, sequence, offset = zip(*pieces)
                yield pa.RecordBatch.from_pydict({name: kept.column(name) for name in kept.schema.names} | {
                    "start": start, "length": size, "ids": pa.array(ids, pa.binary()), "doc_tokens": n,
                    "sequence_id": sequence, "offset": offset})
    return run


def _begins(curve: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, begin): the tokens of all documents before each one, in the order of the curve."""
    order = ["key", "id", "row"]
    ranges = scratch.save("ranges", curve.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = ranges.groupBy("part").agg(F.sum("n").alias("size"))  # one row per part: their running sum is a small job
    earlier = sizes.select("part", F.sum("size").over(Window.orderBy("part")).alias("base"), "size")
    within = Window.partitionBy("part").orderBy(*order)
    return (ranges.withColumn("upto", F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(earlier, "part").select("row", (F.col("base") - F.col("size") + F.col("upto") - F.col("n")).alias("begin")))


def pack(docs: DataFrame, tokenizer: str, carry: list[str], length: int = 1024, end: int = 0,
         text: str = "text") -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: the columns ``carry``, ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequences have no gaps;
    the last few have lengths of powers of two. Every text is closed by the id ``end``;
    NULL and empty texts have only that. Repeated rows are packed each for itself, side by
    side. The same rows give the same sequences, but for the order of equal ones.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(*(F.col(c).alias(h) for h, c in held.items()), F.col("doc_id").alias("id"),
                       F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text").schema)
    encoded = scratch.save("encoded", map_arrow(rows, _encode(tokenizer, end),
                                                f"{schema}, n long, width int, ids binary, point array<double>"))
    middle = encoded.agg(*(f(F.get("point", F.lit(k))) for k in range(DIMENSIONS) for f in (F.avg, F.stddev_pop))).first()

    @F.pandas_udf("long")
    def key(points: pd.Series) -> pd.Series:
        point = np.stack(points.to_list()).T
        mean, spread = np.array(middle[::2])[:, None], np.array(middle[1::2])[:, None]
        share = 1 / (1 + np.exp(-1.7 * (point - mean) / np.maximum(spread, 1e-9)))  # near the normal distribution
        return pd.Series(hilbert_key(np.minimum(share * (1 << PLACES), (1 << PLACES) - 1), PLACES))

    curve = scratch.save("curve", shipped(encoded).select("row", "id", "n", key("point").alias("key")))
    total = curve.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in encoded.schema if f.name in held)
    pieces = map_arrow(encoded.drop("id", "point").join(_begins(curve, scratch), "row"), _cut(length, total),
                       f"{schema}start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.select(*(F.col(h).alias(c) for h, c in held.items()), "start", "length", "ids", "doc_tokens",
                         "sequence_id", "offset")
