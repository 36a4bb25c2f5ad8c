"""Near-duplicate documents: MinHash bands, Bayesian pruning of candidates, exact confirmation.

1. Each text becomes its set of word shingles. Texts with equal sets are one
   entry from then on, however many copies there are.
2. MinHash signatures are cut into bands; entries that agree on a band share a
   bucket. Each bucket elects a hub, the entry that shares most buckets, and only
   the pairs (member, hub) are compared, so a bucket of n entries costs n pairs.
3. A pair's signatures are compared batch by batch. It is dropped as soon as the
   posterior probability of its similarity reaching the threshold falls below the
   miss probability. Survivors are confirmed on the full shingle sets.
4. Links join entries into components. Buckets that still hold several components
   besides their hub's pairs are compared in full, on the shingle sets, in blocks of
   bounded size, so that no link is lost to the choice of hubs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm import words as W
from sitepulse.llm.components import components
from sitepulse.llm.tasks import map_arrow
from sitepulse.sources.storage import Scratch

HASHES = 128
BATCH = 32
#: Shingles that one block of a large bucket holds at most (about 8 bytes each).
BLOCK_SHINGLES = 1 << 20


def bands_for(similarity: float, miss: float) -> int:
    """The most signature values a band can have while similar pairs share a band but for ``miss``."""
    return max(r for r in range(1, HASHES + 1) if r == 1 or (1 - similarity ** r) ** (HASHES // r) <= miss)


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, the least matches at which a pair stays in.

    With a uniform prior, m matches of n leave a Beta(m + 1, n - m + 1) posterior,
    whose upper tail equals the chance of at most m successes in n + 1 draws.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = (1 - similarity) ** (n + 1), 0
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and where each text begins.

    A text of fewer words than ``size``, but not none, is one shingle.
    """
    w = W.split(texts, W.SPACED_LOWER)
    hashes, at = W.runs(w.hashes, w.first, size)
    owner = w.owner()[at]
    count = np.diff(w.first)
    for i in np.flatnonzero((count > 0) & (count < size)):
        whole, _ = W.runs(w.hashes[w.first[i]:w.first[i + 1]], np.array([0, count[i]]), int(count[i]))
        k = np.searchsorted(owner, i)
        owner, hashes = np.insert(owner, k, i), np.insert(hashes, k, whole)
    first = np.searchsorted(owner, np.arange(len(count) + 1))
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(count) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The upper half of the least value of each of the hash functions, for texts with shingles."""
    factors = W.mix(np.arange(1, HASHES + 1)) | np.uint64(1)
    out = np.empty((len(first) - 1, HASHES), np.uint32)
    i = 0
    while i < len(first) - 1:  # a few texts at a time stay in the processor's cache
        j = max(i + 1, int(np.searchsorted(first, first[i] + 16384, "right")) - 1)
        part, starts = hashes[first[i]:first[j]], first[i:j] - first[i]
        for k in range(HASHES):
            out[i:j, k] = np.minimum.reduceat(part * factors[k], starts) >> np.uint64(32)
        i = j
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            n = np.diff(first)
            full = np.flatnonzero(n > 0)
            prints = np.zeros((2, len(n)), np.uint64)
            signature = np.zeros(len(n), object)
            signature[:] = None
            if len(full):
                prints[0, full] = np.add.reduceat(W.mix(hashes), first[full])
                prints[1, full] = np.add.reduceat(W.mix(hashes ^ np.uint64(W.ODD)), first[full])
                signature[full] = [row.tobytes() for row in _signatures(hashes, np.append(first[full], first[-1]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(prints[0].view(np.int64)),
                 pa.array(prints[1].view(np.int64)), pa.array(signature, pa.binary())],
                names=["id", "n_shingles", "print_a", "print_b", "signature"])
    return run


def _prune(similarity: float, miss: float):
    least = least_matches(similarity, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                    for c in ("signature_u", "signature_v"))
            alive, matches = np.arange(len(a)), np.zeros(len(a), int)
            for k, at in enumerate(range(0, HASHES, BATCH)):
                matches[alive] += (a[alive, at:at + BATCH] == b[alive, at:at + BATCH]).sum(1)
                alive = alive[matches[alive] >= least[k]]
            yield batch.select(["u", "v"]).take(pa.array(alive))
    return run


def _link_groups(size: int, percent: int):
    """Exact links inside runs of rows with equal ``group``, from each row marked ``asks`` to all others.

    Emits a link only if it joins rows that earlier links have not joined, so a
    group of n rows yields fewer than n links.
    """
    def links(sets: list[np.ndarray], asks: np.ndarray, label: np.ndarray) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        mark = np.zeros(len(ids) + 1, bool)
        for i in np.flatnonzero(asks):
            own = ids[starts[i]:starts[i + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[ids].astype(np.int64), starts[:-1])
            mark[own] = False
            near = (100 * common >= percent * (sizes + sizes[i] - common)) & (label != label[i])
            while near.any():
                j = int(np.argmax(near))
                yield i, j
                label[label == label[j]] = label[i]
                near &= label != label[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in W.whole_groups(batches):
            group = rows.column("group").to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            ids, labels = rows.column("id").to_numpy(), rows.column("component").to_numpy()
            asks = rows.column("asks").to_numpy(zero_copy_only=False)
            hashes, first = shingle_sets(rows.column("text"), size)
            found = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                sets = [hashes[first[i]:first[i + 1]] for i in range(a, b)]
                found += [(ids[a + i], ids[a + j]) for i, j in links(sets, asks[a:b], labels[a:b].copy())]
            u, v = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])
    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its set
    of distinct ``shingle``-word runs, A-Z lower-cased), ``component_id`` (the least
    id reachable over links, its own included) and ``kept`` (whether it is that id).
    NULL, empty and blank texts have no shingles and are linked with nothing. A text
    shorter than a shingle counts as one shingle. Rows that repeat an id share that
    id's component; an id is taken to name one text. Rows without an id are linked with
    nothing. ``miss`` bounds, per similar pair, the chance that no band brings
    it together and the chance that pruning drops it. Other columns are ignored.
    """
    spark, similarity = docs.sparkSession, percent / 100
    scratch = Scratch(spark, "near-duplicates")
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = scratch.save("sketches", map_arrow(
        source, _sketch(shingle), "id long, n_shingles long, print_a long, print_b long, signature binary"))
    prints = ["n_shingles", "print_a", "print_b"]
    entries = scratch.save("entries", sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*prints).agg(F.min("id").alias("entry")))
    signatures = scratch.save("signatures", sketches.join(
        entries, [*(sketches[c] == entries[c] for c in prints), sketches["id"] == entries["entry"]], "left_semi")
        .dropDuplicates(["id"]).select(F.col("id").alias("entry"), "n_shingles", "signature"))

    # buckets of entries that agree on a band, and in each the entry that shares most buckets
    r = bands_for(similarity, miss)
    keys = [F.xxhash64(F.substring("signature", 4 * r * k + 1, 4 * r), F.lit(k)) for k in range(HASHES // r)]
    banded = signatures.select("entry", "n_shingles", F.explode(F.array(*keys)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = scratch.save("members", banded.join(shared, "bucket"))
    rank = members.groupBy("entry").agg(F.sum("size").alias("rank"))
    hubs = (members.join(rank, "entry").groupBy("bucket")
            .agg(F.max(F.struct("rank", (-F.col("entry")).alias("entry"))).alias("top"))
            .select("bucket", (-F.col("top.entry")).alias("hub")))
    members = scratch.save("hubs", members.join(hubs, "bucket"))
    scratch.drop("members")

    pairs = members.where("entry != hub").select(F.col("hub").alias("u"), F.col("entry").alias("v")).distinct()
    signed = signatures.select("entry", "signature")
    near = scratch.save("near", map_arrow(
        pairs.join(signed.toDF("u", "signature_u"), "u").join(signed.toDF("v", "signature_v"), "v"),
        _prune(similarity, miss), "u long, v long"))

    # the texts of all entries that exact comparisons may need
    asked = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 2").select("bucket")
    needed = (near.select(F.explode(F.array("u", "v")).alias("id"))
              .union(members.join(asked, "bucket", "left_semi").select("entry")).distinct())
    texts = scratch.save("texts", source.join(needed, "id", "left_semi").dropDuplicates(["id"]))

    # each hub with the members that passed, in blocks of bounded size
    sizes = signatures.select(F.col("entry").alias("v"), "n_shingles")
    weight = near.join(sizes, "v").groupBy("u").agg(F.sum("n_shingles").alias("total"))
    blocks = near.join(weight.select("u", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")), "u")
    passed = blocks.select(F.xxhash64("u", F.pmod(F.xxhash64("v"), "blocks")).alias("group"), F.col("v").alias("id"),
                           F.lit(False).alias("asks"))
    asking = blocks.select(F.xxhash64("u", F.pmod(F.xxhash64("v"), "blocks")).alias("group"), F.col("u").alias("id"),
                           F.lit(True).alias("asks")).distinct()
    links = scratch.save("links", _confirmed(passed.union(asking).withColumn("component", F.col("id")),
                                             texts, shingle, percent))
    joined = scratch.save("joined", components(links, scratch, "first"))

    # buckets whose members, the hub apart, lie in several components: compare all, block by block
    labelled = (members.join(joined, members["entry"] == joined["node"], "left")
                .select("bucket", "entry", "hub", "n_shingles", F.coalesce("component", "entry").alias("component")))
    mixed = (labelled.where("entry != hub").groupBy("bucket")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"),
                  F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
             .where("least != most").select("bucket", "blocks"))
    open_ = labelled.join(mixed, "bucket").withColumn("own", F.pmod(F.xxhash64("entry"), "blocks"))
    largest = (open_.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"))
               .select("bucket", F.col("top.component").alias("largest")))
    laid = (open_.join(largest, "bucket")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                    F.col("entry").alias("id"), (F.col("component") != F.col("largest")).alias("asks"), "component"))
    more = scratch.save("more", _confirmed(laid, texts, shingle, percent))
    final = scratch.save("final", components(links.union(more), scratch, "second"))
    scratch.drop("texts", "near", "hubs", "links", "more", "joined", "signatures")

    entry_of = entries.join(final, entries["entry"] == final["node"], "left").select(
        *prints, F.coalesce("component", "entry").alias("component_id"))
    return (sketches.drop("signature").join(entry_of, prints, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _confirmed(rows: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Exact links (u, v) inside the groups of ``rows``."""
    grouped = (rows.join(texts, "id").select("group", "id", "asks", "component", "text")
               .repartition("group").sortWithinPartitions("group"))
    return map_arrow(grouped, _link_groups(shingle, percent), "u long, v long")
