"""Token ids of documents as flat binary files that training jobs can map into memory.

Documents are laid out in ascending id order over numbered parts. A part has three
files of little-endian numbers, without headers:

- ``.bin``: the token ids of its documents, one after the other, in 16 bits if the
  vocabulary allows, else 32;
- ``.off``: for each document, and for the end, the 64-bit position of its first id;
- ``.doc``: the 64-bit document ids.

The manifest, a Parquet table, lists the parts with their base: the number of ids in
all parts before. A task that runs again writes files under new names, and the
manifest names only those of the task that counted, so lost executors do no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm import words as W
from sitepulse.llm.tasks import map_arrow
from sitepulse.sources.storage import Scratch, qualified

#: Words whose ids a worker remembers.
REMEMBERED = 3_000_000


class Encoder:
    """Encodes texts with the tokenizer in ``path``, asking it once per distinct word.

    The result equals encoding whole texts, for tokenizers that drop white space,
    fold case and never merge letters with the punctuation after them. Texts with the
    character ``whole`` may hold special tokens, which are neither folded nor cut, and
    are encoded as a whole. Other kinds of tokenizers override both.
    """

    whole = "<"

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._known, self._at, self._count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(ids) for ids in found], np.int64)
        at = len(self._ids) + np.cumsum(count) - count
        place = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, place, hashes)
        self._at, self._count = np.insert(self._at, place, at), np.insert(self._count, place, count)
        self._ids = np.concatenate([self._ids, np.array([i for ids in found for i in ids], self.dtype)])

    def pieces(self, texts: pa.Array) -> W.Words:
        return W.split(texts, W.PIECES_LOWER)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end``, and where each text begins."""
        w = self.pieces(texts)
        order = np.argsort(w.hashes)
        ranked = w.hashes[order]
        fresh = np.ones(len(ranked), bool)
        fresh[1:] = ranked[1:] != ranked[:-1]
        distinct, example = ranked[fresh], order[fresh]
        if len(self._known) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self._known, assume_unique=True)
        self._learn(distinct[new], [w.data[w.start[i]:w.end[i]].tobytes().decode() for i in example[new]])
        place = np.empty(len(order), np.int64)
        place[order] = np.searchsorted(self._known, distinct)[np.cumsum(fresh) - 1]
        count = self._count[place]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self._ids[np.repeat(self._at[place] - before[:-1], count) + np.arange(before[-1])]
        ends = before[w.first[1:]]
        ids, first = np.insert(ids, ends, end), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
        whole = np.flatnonzero(pc.fill_null(pc.match_substring(texts, self.whole), False).to_numpy(zero_copy_only=False)) \
            if self.whole else ()
        if len(whole):
            parts = np.split(ids, first[1:-1])
            for i in whole:
                found = self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                parts[i] = np.array([*found, end], self.dtype)
            ids, first = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, first


@cache
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, which serves many tasks."""
    return Encoder(path)


def _write(folder: str, tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex[:8]}"
        docs = total = 0
        with (store.open_output_stream(f"{root}/{name}.bin") as out, store.open_output_stream(f"{root}/{name}.off") as off,
              store.open_output_stream(f"{root}/{name}.doc") as doc):
            for batch in W.slices(batches):
                ids, first = encoder.encode(batch.column("text"), end)
                out.write(ids.tobytes())
                off.write((first[:-1] + total).astype("<i8").tobytes())
                doc.write(batch.column("id").to_numpy().astype("<i8").tobytes())
                docs, total = docs + len(batch), total + len(ids)
            off.write(np.array([total], "<i8").tobytes())
        if docs:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "n_docs": [docs],
                                              "n_tokens": [total], "width": pa.array([encoder.dtype.itemsize], pa.int32())})
    return run


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where it lies on a mounted disk, else fetched."""
    if store.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), kind)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, offsets, docs = (_mapped(store, f"{root}/{row['name']}.{end}", kind) for end, kind in
                                  (("bin", f"<u{row['width']}"), ("off", "<i8"), ("doc", "<i8")))
            for a in range(0, len(docs), 10_000):
                at = offsets[a:a + 10_001]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.asarray(docs[a:a + 10_000]), "start": at[:-1] + row["base"], "n_tokens": np.diff(at),
                    "ids_crc32": pa.array([zlib.crc32(ids[i:j].astype("<u4").tobytes())
                                           for i, j in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())})
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 1, text: str = "text",
                      folder: str | None = None) -> tuple[str, DataFrame]:
    """Write the token ids of every row of ``docs`` (doc_id, text); returns the folder and the manifest.

    Every text is closed by the id ``end``; NULL and empty texts have only that. Rows
    that repeat a doc_id are written one after the other. Rows without a doc_id can't be
    found again and are left out. ``folder`` is a new folder that all executors reach, by
    default one under the shared checkpoint folder; without a scheme it lies on the
    session's default file system.
    """
    spark = docs.sparkSession
    if folder is None:
        folder = Scratch(spark, "token-files").path
    folder = qualified(spark, folder)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
               .repartitionByRange("id").sortWithinPartitions("id"))
    parts = map_arrow(ordered, _write(folder, tokenizer, end),
                      "part int, name string, n_docs long, n_tokens long, width int")
    parts.write.parquet(f"{folder}/parts")
    # one row per part: their running sum is a small job
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder}/manifest")
    return folder, spark.read.parquet(f"{folder}/manifest")


def read_token_files(folder: str, manifest: DataFrame) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` over all parts, ``n_tokens`` and ``ids_crc32``."""
    parts = manifest.repartitionByRange(max(manifest.count(), 1), "part")  # a set number of tasks is never merged
    return map_arrow(parts, _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
