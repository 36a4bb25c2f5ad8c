"""Passages that repeat across documents: every window of words is compared, whatever the number of copies.

A window belongs to the bucket of its minimiser, the least hash among its runs of
``SEED`` words. Consecutive windows mostly share it, so they travel together as one
string of words, compressed with the others of their bucket. Inside a bucket, strings
are sorted by the first document that has them; the first sight of a window then names
the least document it starts in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow

SEED = 3
#: Bytes of text whose strings meet in one bucket.
BUCKET_BYTES = 16 << 20
#: Bytes of text that are cut into strings at once, and of strings that are compressed together, at which level.
SLICE_BYTES, SENT_BYTES, LEVEL = 1 << 20, 48 << 20, 6


def _minimisers(w: W.Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of ``span`` words inside one text, and the window's minimiser."""
    seeds = np.full(len(w.hashes), np.iinfo(np.uint64).max)
    hashes, at = W.runs(w.hashes, w.first, SEED)
    seeds[at] = hashes
    reach, wanted = 1, span - SEED + 1  # how many seeds ``seeds`` already takes the least of
    while reach < wanted:
        step = min(reach, wanted - reach)
        seeds = np.minimum(seeds[:-step], seeds[step:]) if len(seeds) > step else seeds[:0]
        reach += step
    last = np.repeat(w.first[1:], np.diff(w.first))[:len(seeds)]
    windows = np.flatnonzero(np.arange(len(seeds)) + span <= last)
    return windows, seeds[windows]


def _strings(batch: pa.RecordBatch, span: int) -> pa.Table:
    """Strings of consecutive windows with one minimiser, each with the documents and places that have it."""
    w = W.split(batch.column("text"))
    windows, least = _minimisers(w, span)
    owner = w.owner()[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(new)
    begin = windows[heads]
    end = windows[np.append(heads[1:], len(windows))[:len(heads)] - 1] + span
    raw, start, stop = w.data.tobytes(), w.start[begin].tolist(), w.end[end - 1].tolist()
    ids, places = batch.column("id").to_numpy()[owner[heads]].tolist(), (begin - w.first[owner[heads]]).tolist()
    rows: dict[bytes, tuple[int, list, list]] = {}
    for a, b, group, doc, place in zip(start, stop, least[heads].view(np.int64).tolist(), ids, places):
        _, docs, at = rows.setdefault(b" ".join(raw[a:b].split()), (group, [], []))
        docs.append(doc)
        at.append(place)
    groups, docs, at = zip(*rows.values()) if rows else ((), (), ())
    return pa.table({"group": pa.array(groups, pa.int64()), "text": pa.array(list(rows), pa.binary()).cast(pa.string()),
                     "docs": pa.array(docs, pa.list_(pa.int64())), "places": pa.array(at, pa.list_(pa.int32()))})


def _compressed(rows: pa.Table) -> bytes:
    """``rows`` without their minimisers, which follow from the texts."""
    rows, sink = rows.drop_columns("group"), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def _pack(span: int, buckets: int):
    """The strings of all texts by the bucket of their minimiser; equal strings of a slice are one row."""
    def sent(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(tables)
        bucket = rows.column("group").to_numpy() % buckets
        order = np.argsort(bucket, kind="stable")
        rows, (numbers, first) = rows.take(pa.array(order)), np.unique(bucket[order], return_index=True)
        ends = np.append(first[1:], len(order))
        return pa.RecordBatch.from_pydict({"bucket": pa.array(numbers, pa.int64()), "rows": pa.array(
            [_compressed(rows.slice(a, b - a)) for a, b in zip(first.tolist(), ends.tolist())], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in W.slices(batches, limit=SLICE_BYTES):
            held.append(_strings(batch, span))
            if sum(rows.nbytes for rows in held) > SENT_BYTES:
                yield sent(held)
                held = []
        if held:
            yield sent(held)
    return run


def _groups(texts: pa.ChunkedArray) -> np.ndarray:
    """The minimiser of each packed string."""
    found = [np.empty(0, np.uint64)]
    for part in texts.chunks:
        w = W.split(part)
        hashes, at = W.runs(w.hashes, w.first, SEED)
        if len(part):
            found.append(np.minimum.reduceat(hashes, np.searchsorted(at, w.first[:-1])))
    return np.concatenate(found)


def _find(span: int):
    """Word ranges of documents covered by windows that start in an earlier document too."""
    def covered(rows: Iterable[dict]) -> Iterator[tuple[int, int, int]]:
        seen: dict[str, int] = {}  # the windows of one minimiser, with their least document
        group = None
        for row in rows:
            if row["group"] != group:
                group, seen = row["group"], {}
            text, least = row["text"], row["least"]
            ends = list(accumulate(len(word) + 1 for word in text.split(" ")))
            starts = [0, *ends]
            owners = [seen.setdefault(text[starts[i]:ends[i + span - 1] - 1], least) for i in range(len(ends) - span + 1)]
            for doc, place in zip(row["docs"], row["places"]):
                at = -1
                for i, owner in enumerate(owners):
                    if owner < doc:
                        at = i if at < 0 else at
                    elif at >= 0:
                        yield doc, place + at, place + i - 1 + span
                        at = -1
                if at >= 0:
                    yield doc, place + at, place + len(owners) - 1 + span

    def run(bucket: pa.Table) -> pa.Table:
        rows = pa.concat_tables(pa.ipc.open_stream(part.as_buffer()).read_all() for part in bucket.column("rows"))
        # only minimisers seen more than once can hold a repeat; the rest goes before anything is sorted
        group = _groups(rows.column("text"))
        _, place = W.indexed(group)
        several = (np.bincount(place)[place] > 1) | (pc.list_value_length(rows.column("docs")).to_numpy() > 1)
        rows, group = rows.filter(pa.array(several)), group[several]
        least = np.array([min(docs.as_py()) for docs in rows.column("docs")], np.int64)
        rows = rows.append_column("group", pa.array(group)).append_column("least", pa.array(least)) \
            .take(pa.array(np.lexsort((least, group))))
        found = [hit for hit in covered(row for part in rows.to_batches(10_000) for row in part.to_pylist())]
        docs, start, stop = zip(*found) if found else ((), (), ())
        return pa.table({"id": pa.array(docs, pa.int64()), "start": pa.array(start, pa.int32()),
                         "stop": pa.array(stop, pa.int32())})
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        kept, total, gone = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words, at, left = (text or "").encode().split(), 0, []
            for span in sorted(spans or (), key=lambda s: s["start"]):
                left += words[at:span["start"]]
                at = max(at, span["stop"])
            left = left + words[at:] if at else words
            kept.append(b" ".join(left))
            total.append(len(words))
            gone.append(len(words) - len(left))
        columns = {name: batch.column(name) for name in batch.schema.names if name != "spans"}
        yield pa.RecordBatch.from_pydict(columns | {
            "text": pa.array(kept, pa.binary()).cast(batch.schema.field("text").type), "n_words": pa.array(total, pa.int64()),
            "n_removed": pa.array(gone, pa.int64())})


def without_repeated_passages(docs: DataFrame, carry: list[str], span: int = 13, text: str = "text") -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) inside a window that also starts in a document of smaller id.

    A window is ``span`` consecutive words, as they stand; the first document with a
    passage keeps it. Windows are judged on the input, not on what is left. Returns the
    columns ``carry`` with ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined
    by single spaces. NULL and empty texts have no words; texts shorter than a window stay
    whole, as do rows without an id. Rows that repeat an id lose the same places.
    """
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(*(F.col(c).alias(h) for h, c in held.items()), F.col("doc_id").cast("long").alias("id"),
                       F.col(text).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    packed = map_arrow(rows.select("id", "text").where("id IS NOT NULL"), _pack(span, size // BUCKET_BYTES + 1),
                       "bucket long, rows binary")
    found = packed.groupBy("bucket").applyInArrow(_find(span), "id long, start int, stop int")
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(spans, "id", "left").drop("id")
    done = map_arrow(joined, _remove, ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in joined.drop("spans").schema) + ", n_words long, n_removed long")
    return done.select(*(F.col(h).alias(c) for h, c in held.items()), "n_words", "n_removed", F.col("text").alias("kept_text"))
