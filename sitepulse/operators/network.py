"""Passes over large networks, block by block.

A pass that follows links one at a time takes a Spark job per link of the longest
chain. Here the nodes are cut into blocks of neighbouring ids, and a task follows all
chains inside its block at once. Only what crosses to another block waits for the next
job, so the number of jobs is the number of times a chain changes blocks. A block holds
at most about ``BLOCK_NODES`` nodes, however large the network or one project in it is.
What each job finds is written to the session's shared folder, so a lost executor
repeats one job.

Values are arrays, so one pass can carry many of them per node. An empty array stands for
no value: for every NULL among arrays, Spark goes through all rows of a batch again when it
hands them to Python.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.shipping import shipped
from sitepulse.sources.storage import Scratch, materialize_flagged

BLOCK_NODES = 50_000

_STATE = ("part long, block int, id long, weight double, base double, told boolean, waits long, "
          "best array<double>, value array<double>, done boolean")


class Blocks:
    """A network cut into blocks: ``nodes`` with their ``block``, and ``links`` (src, dst, lag) with both ends' blocks.

    Links with an end that is no node are left out.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame):
        self.scratch = Scratch(nodes.sparkSession, "network")
        nodes = self.scratch.save("all", nodes)
        self.count = nodes.count() // BLOCK_NODES + 1
        self.nodes = self.scratch.save("nodes", nodes.repartitionByRange(self.count, "id")
                                       .withColumn("block", F.spark_partition_id()))
        ends = self.nodes.select("id", "block").hint("merge")  # too many nodes to send them all to every executor
        lag = F.col("lag").cast("double") if "lag" in links.columns else F.lit(0.0)
        self.links = self.scratch.save("links", (
            links.select("src", "dst", lag.alias("lag"))
            .join(ends.select(F.col("id").alias("src"), F.col("block").alias("of")), "src")
            .join(ends.select(F.col("id").alias("dst"), F.col("block").alias("to")), "dst")))
        self._divide()

    def add(self, nodes: DataFrame, links: DataFrame) -> None:
        """Add nodes and links whose blocks (``block``; ``of`` and ``to``) the caller knows."""
        self.nodes = self.scratch.save("more-nodes", self.nodes.unionByName(nodes))
        self.links = self.scratch.save("more-links", self.links.unionByName(links))
        self._divide()

    def _divide(self) -> None:
        self.inner = self.links.where("of = to").select(F.col("of").alias("block"), "src", "dst", "lag")
        self.cross = self.links.where("of <> to").select(F.col("to").alias("block"), "src", "dst", "lag")


def _filled(column: pa.ChunkedArray) -> np.ndarray:
    """Which arrays of a column have entries."""
    return pc.list_value_length(column).to_numpy() > 0


def _matrix(column: pa.ChunkedArray, width: int, kind: type, missing: float) -> np.ndarray:
    """A column of arrays as rows of a matrix; an empty one gives a row of ``missing``."""
    there = _filled(column)
    out = np.full((len(there), width), missing, kind)
    if there.any():
        out[there] = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return out


def _arrays(rows: np.ndarray, shown: np.ndarray) -> pa.Array:
    """Rows of a matrix as arrays, empty where not ``shown``."""
    ends = np.concatenate([[0], np.cumsum(np.where(shown, rows.shape[1], 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[shown].ravel()))


class _Links:
    """The links that start and end among ``ids``, a sorted array."""

    def __init__(self, ids: np.ndarray, src: np.ndarray, dst: np.ndarray, lag: np.ndarray):
        a, b = (np.minimum(np.searchsorted(ids, end), len(ids) - 1) for end in (src, dst))
        known = np.flatnonzero((ids[a] == src) & (ids[b] == dst))
        order = known[np.argsort(a[known], kind="stable")]
        self.src, self.dst, self.lag = a[order], b[order], lag[order]
        self.first = np.searchsorted(self.src, np.arange(len(ids) + 1))

    def out_of(self, nodes: np.ndarray) -> np.ndarray:
        """Places of all links that start in ``nodes``."""
        size = self.first[nodes + 1] - self.first[nodes]
        return np.repeat(self.first[nodes] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _gather(into: np.ndarray, at: np.ndarray, values: np.ndarray, op: np.ufunc) -> np.ndarray:
    """Combine ``values`` into the rows ``at`` of ``into``; returns the rows, each once."""
    order = np.argsort(at, kind="stable")
    rows, first = np.unique(at[order], return_index=True)
    if len(rows):
        into[rows] = op(into[rows], op.reduceat(values[order], first, axis=0))
    return rows


def _settle(width: int, spans: Callable | None):
    """Give every node of a block its value once all nodes before it have theirs."""
    def run(nodes: pa.Table, links: pa.Table) -> pa.Table:
        if not len(nodes):
            return nodes
        nodes = nodes.sort_by("id")
        ids, weight, waits = (nodes.column(c).to_numpy() for c in ("id", "weight", "waits"))
        waits, base = waits.copy(), nodes.column("base").to_numpy()
        best = np.maximum(_matrix(nodes.column("best"), width, float, -np.inf), base[:, None])
        sent = _filled(links.column("value"))
        arrived = links.filter(pa.array(sent))
        inside = links.filter(pa.array(~sent))
        at = np.searchsorted(ids, arrived.column("dst").to_numpy())
        _gather(best, at, _matrix(arrived.column("value"), width, float, 0) + arrived.column("lag").to_numpy()[:, None], np.maximum)
        np.subtract.at(waits, at, 1)
        found = _Links(ids, *(inside.column(c).to_numpy() for c in ("src", "dst", "lag")))
        done = np.zeros(len(ids), bool)
        ready = np.flatnonzero(waits == 0)
        while len(ready):
            done[ready] = True
            best[ready] += spans(ids[ready], weight[ready], nodes.column("part")[0].as_py()) if spans else weight[ready, None]
            out = found.out_of(ready)
            np.subtract.at(waits, found.dst[out], 1)
            reached = _gather(best, found.dst[out], best[found.src[out]] + found.lag[out, None], np.maximum)
            ready = reached[waits[reached] == 0]
        told = nodes.column("told").to_numpy()
        results = {"waits": pa.array(waits), "best": _arrays(best, ~done), "value": _arrays(best, done & told), "done": pa.array(done)}
        return pa.table({name: results.get(name, nodes.column(name)) for name in nodes.column_names})
    return run


def settle(blocks: Blocks, width: int = 1, parts: int = 1, spans: Callable | None = None) -> DataFrame:
    """Longest paths: each node starts when all nodes before it allow.

    ``blocks`` has nodes (id, weight, base, told). A node's value is its weight added to
    the greatest of ``base`` and, over links into it, the other end's value plus ``lag``;
    repeated links change nothing. Returns (part, id, value, done); nodes on a cycle or
    after one are not ``done`` and have no value, nor have those that are not ``told``.

    With ``spans``, a function of ids, weights and part, values have ``width`` entries per
    part, and it returns what each entry of a node adds. All parts are worked out apart.
    """
    waits = blocks.links.groupBy("dst").agg(F.count(F.lit(1)).alias("waits"))
    none = F.array().cast("array<double>")
    state = (blocks.nodes.join(waits.hint("merge"), F.col("id") == F.col("dst"), "left").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "block", "id",
        F.col("weight").cast("double"), F.col("base").cast("double"), "told",
        F.coalesce("waits", F.lit(0)).cast("long").alias("waits"), none.alias("best"), none.alias("value"), F.lit(False).alias("done")))
    across = blocks.cross.select(F.col("src").alias("id")).distinct().withColumn("across", F.lit(True))
    if blocks.count > 1:  # other blocks need to know these, whoever else does
        state = state.join(across, "id", "left").withColumn("told", F.col("told") | F.col("across").isNotNull()) \
            .select("part", "block", "id", "weight", "base", "told", "waits", "best", "value", "done")
    inner = blocks.inner.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                                "block", "src", "dst", "lag", none.alias("value"))
    arrived, settled = inner, []
    while True:
        groups = shipped(state).groupBy("part", "block").cogroup(arrived.groupBy("part", "block"))
        out, any_done = materialize_flagged(groups.applyInArrow(_settle(width, spans), _STATE), "done", "network")
        settled.append(out.where("done"))
        state = out.where("NOT done")
        if blocks.count == 1 or not any_done:
            break
        sent = out.where("done").select("part", F.col("id").alias("src"), "value").join(blocks.cross, "src")
        arrived = inner.unionByName(sent)
    result = state
    for part in settled:
        result = result.unionByName(part)
    return result.select("part", "id", "value", "done")


def _spread(width: int, op: np.ufunc, nothing: int):
    """Carry values along all links of a block until none changes."""
    def run(values: pa.Table, links: pa.Table) -> pa.Table:
        if not len(values):
            return values
        src, dst = (links.column(c).to_numpy() for c in ("src", "dst"))
        own, fresh = values.column("id").to_numpy(), values.column("fresh").to_numpy()
        ids = np.unique(np.concatenate([src, dst, own]))
        now, given = np.full((2, len(ids), width), nothing, np.int64)
        rows, at = _matrix(values.column("value"), width, np.int64, nothing), np.searchsorted(ids, own)
        _gather(given, at[~fresh], rows[~fresh], op)
        now[:] = given
        _gather(now, at[fresh], rows[fresh], op)
        found = _Links(ids, src, dst, np.zeros(len(src)))
        moved = np.flatnonzero((now != given).any(1))
        while len(moved):
            out = found.out_of(moved)
            reached = np.unique(found.dst[out])
            before = now[reached]
            _gather(now, found.dst[out], now[found.src[out]], op)
            moved = reached[(now[reached] != before).any(1)]
        kept = (now != nothing).any(1)
        size = int(kept.sum())
        return pa.table({"part": pa.array([values.column("part")[0].as_py()] * size, pa.int64()),
                         "block": pa.array([values.column("block")[0].as_py()] * size, pa.int32()), "id": ids[kept],
                         "value": _arrays(now[kept], np.ones(size, bool)), "fresh": (now != given).any(1)[kept]})
    return run


def spread(blocks: Blocks, seeds: DataFrame, width: int = 1, least: bool = True) -> DataFrame:
    """Carry the values of ``seeds`` (part, id, value array<long>) to all nodes they reach.

    A node's value combines its own seed and those of all nodes it can be reached from:
    entry by entry, the least (if ``least``) or all bits. Returns (part, id, value) of
    every node that is reached. Parts are worked out apart.
    """
    run = _spread(width, np.minimum if least else np.bitwise_or, np.iinfo(np.int64).max if least else 0)
    state = seeds.join(blocks.nodes.select("id", "block"), "id").select("part", "block", "id", "value", F.lit(True).alias("fresh"))
    while True:
        active = state.select(F.col("part").alias("part"), F.col("block").alias("block")).distinct() \
            .join(blocks.inner, "block").select("part", "block", "src", "dst")
        groups = shipped(state).groupBy("part", "block").cogroup(active.groupBy("part", "block"))
        out, moved = materialize_flagged(groups.applyInArrow(
            run, "part long, block int, id long, value array<long>, fresh boolean"), "fresh", "network")
        if blocks.count == 1 or not moved:
            return out.select("part", "id", "value")
        sent = out.where("fresh").select("part", F.col("id").alias("src"), "value", "fresh").join(blocks.cross, "src")
        state = out.withColumn("fresh", F.lit(False)).unionByName(
            sent.select("part", "block", F.col("dst").alias("id"), "value", "fresh"))
