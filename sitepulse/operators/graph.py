"""The task dependency network: depth, critical path, float, cycles, downstream reach.

A project's network can hold a large share of all tasks, so nothing here groups a
project into one task. All algorithms are passes of :mod:`sitepulse.operators.network`
over blocks of tasks: longest paths for depth, critical path and float (tasks on or
after a cycle get no value), least labels for strongly connected components, and sets
of bits for downstream reach. Tables with a row per task are joined by merging: a few
bytes a row, they look small enough to send whole to every executor, and are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.shipping import shipped
from sitepulse.operators import network
from sitepulse.sources import storage


def links(dependencies: DataFrame) -> DataFrame:
    """Distinct directed links predecessor → task (src → dst), both ids present."""
    return (dependencies.where(F.col("predecessor_task_id").isNotNull() & F.col("task_id").isNotNull())
            .select(F.col("predecessor_task_id").alias("src"), F.col("task_id").alias("dst")).distinct())


def peel(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest path to each node.

    ``nodes``: (id, weight). ``edges``: (src, dst, lag). value = max(0, max over in-edges
    of value(src) + lag) + weight. Returns (id, value, resolved); unresolved nodes (on a
    cycle or downstream of one) have NULL value.
    """
    blocks = network.Blocks(nodes.select("id", "weight", F.lit(0).alias("base"), F.lit(True).alias("told")), edges)
    return network.settle(blocks).select("id", F.get("value", F.lit(0)).cast("long").alias("value"),
                                         F.col("done").alias("resolved"))


def dependency_depth(dependencies: DataFrame) -> DataFrame:
    """Per task in the network: longest chain of predecessors; NULL on or after a cycle."""
    e = links(dependencies)
    nodes = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct() \
        .withColumn("weight", F.lit(1).cast("long"))
    peeled = peel(nodes, e.withColumn("lag", F.lit(0).cast("long")))
    return peeled.select(F.col("id").alias("task_id"), (F.col("value") - 1).cast("bigint").alias("depth"))


def finish_to_start(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Distinct finish-to-start links (src, dst, lag, project_id) between two different tasks of one project."""
    fs = dependencies.where(L.is_label("dependency_type", "FS")).dropDuplicates() \
        .where(F.col("task_id").isNotNull() & F.col("predecessor_task_id").isNotNull()
               & (F.col("task_id") != F.col("predecessor_task_id")))
    succ = tasks.select(F.col("task_id").alias("dst"), F.col("project_id").alias("_pd"))
    pred = tasks.select(F.col("task_id").alias("src"), F.col("project_id").alias("_ps"))
    return (fs.select(F.col("predecessor_task_id").alias("src"), F.col("task_id").alias("dst"),
                      F.coalesce(F.col("lag_days"), F.lit(0)).cast("long").alias("lag"))
            .join(succ.hint("merge"), "dst").join(pred.hint("merge"), "src").where(F.col("_pd") == F.col("_ps"))
            .select("src", "dst", "lag", F.col("_pd").alias("project_id")))


def dependency_critical_path(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per project: the longest finish-to-start chain weighted by planned durations.

    ES = max(0, max EF(pred) + lag), EF = ES + duration.
    """
    t = tasks.select(F.col("task_id").alias("id"), "project_id",
                     F.coalesce(F.col("planned_duration_days"), F.lit(0)).cast("long").alias("weight"))
    e = finish_to_start(tasks, dependencies)
    peeled = peel(t.select("id", "weight"), e).join(t.select("id", "project_id").hint("merge"), "id")
    per_project = peeled.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        (F.count_if(~F.col("resolved")) > 0).alias("has_cycle"),
        F.max("value").alias("_best"),
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("id").alias("id"))).alias("_end"))
    return per_project.select(
        "project_id", F.col("tasks").cast("bigint").alias("tasks"), "has_cycle",
        F.when(~F.col("has_cycle"), F.col("_best")).cast("bigint").alias("path_days"),
        F.when(~F.col("has_cycle"), F.col("_end.id")).cast("bigint").alias("end_task_id"))


def _inner(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The links between two of ``nodes``."""
    return edges.join(nodes.select(F.col("id").alias("src")), "src").join(nodes.select(F.col("id").alias("dst")), "dst")


def _trimmed(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The nodes that lie on a cycle, or both after one and before one."""
    flat = F.lit(0).cast("long").alias("weight")
    after = storage.materialize(peel(nodes.select("id", flat), edges).where("NOT resolved").select("id", flat), "graph")
    back = _inner(after, edges).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return storage.materialize(peel(after, back).where("NOT resolved").select("id"), "graph")


def _spread_labels(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, label): the least label of ``seeds`` (id, label) that reaches each node."""
    value = F.array("label").alias("value")
    out = network.spread(network.Blocks(nodes.select("id"), edges), seeds.select(F.lit(0).cast("long").alias("part"), "id", value))
    return out.select("id", F.get("value", F.lit(0)).alias("label"))


def strongly_connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node on a cycle of two or more; component = smallest id of its SCC.

    Each pass labels nodes with the least hashed id that reaches them. The node whose own
    hash that is reaches all nodes of the label, and those that lead back to it are its
    SCC. Hashes spread the starting points, so that few passes are needed although ids
    rise along the chains. Links between labels can't be on a cycle and are dropped.
    """
    own = F.xxhash64("id")
    rest, found = _trimmed(nodes, edges), []
    while not rest.isEmpty():
        edges = storage.materialize(_inner(rest, edges), "graph")
        labels = _spread_labels(rest, edges, rest.select("id", own.alias("label")))
        ends = [labels.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")]
        edges = storage.materialize(edges.join(ends[0], "src").join(ends[1], "dst").where("src_label = dst_label")
                                    .select("src", "dst"), "graph")
        back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        found.append(_spread_labels(rest, back, labels.where(own == F.col("label"))))
        rest = _trimmed(rest.join(found[-1], "id", "left_anti"), edges)
    if not found:
        return nodes.sparkSession.createDataFrame([], "id long, component long")
    members = reduce(DataFrame.unionByName, found)
    named = members.groupBy("label").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(named, "label").select("id", "component")


def dependency_cycles(dependencies: DataFrame) -> DataFrame:
    """Tasks on circular dependencies with their SCC (smallest task_id) and its size."""
    e = storage.materialize(links(dependencies), "graph")
    loops = e.where("src = dst").select(F.col("src").alias("id"))
    apart = e.where("src <> dst")
    nodes = apart.select(F.col("src").alias("id")).union(apart.select(F.col("dst").alias("id"))).distinct()
    comps = storage.materialize(strongly_connected(nodes, apart), "graph")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    alone = loops.join(comps, "id", "left_anti").select("id", F.col("id").alias("component"), F.lit(1).cast("long").alias("component_size"))
    return comps.join(sizes, "component").select("id", "component", "component_size").unionByName(alone).select(
        F.col("id").cast("bigint").alias("task_id"), F.col("component").cast("bigint").alias("component_id"), "component_size")


#: Sources whose reach is worked out together, one bit each.
SOURCES = 2048


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part and bit: how many nodes have it, and how many critical ones."""
    for batch in batches:
        parts = batch.column("part").to_numpy()
        bits = np.unpackbits(np.array(batch.column("value").flatten()).reshape(len(batch), -1).view(np.uint8), axis=1, bitorder="little")
        critical = batch.column("critical").to_numpy(zero_copy_only=False)
        for part in np.unique(parts):
            own = parts == part
            nodes, crucial = bits[own].sum(0, dtype=np.int64), bits[own & critical].sum(0, dtype=np.int64)
            place = np.flatnonzero(nodes)
            yield pa.RecordBatch.from_pydict({"part": np.full(len(place), part), "place": place, "nodes": nodes[place],
                                              "critical": crucial[place]})


def downstream_counts(sources: DataFrame, edges: DataFrame, critical: DataFrame) -> DataFrame:
    """(id, nodes, critical): how many nodes each of ``sources`` (id) reaches, itself excluded, and how many ``critical`` (id) ones.

    Every source is one bit of a set that travels along the links, so a node stores one
    bit, not a row, for each source that reaches it.
    """
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    blocks = network.Blocks(nodes, edges)
    place = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    bit = F.col("place") % SOURCES
    numbered = storage.materialize(blocks.nodes.join(sources.select("id").distinct(), "id").withColumn("place", place).select(
        "id", (F.col("block").cast("long") * network.BLOCK_NODES + F.floor(F.col("place") / SOURCES)).alias("part"), bit.alias("place")), "graph")
    words = F.transform(F.sequence(F.lit(0), F.lit(SOURCES // 64 - 1)),
                        lambda i: F.when(i == F.floor(F.col("place") / 64), F.expr("shiftleft(1L, place % 64)")).otherwise(F.lit(0).cast("long")))
    reached = network.spread(blocks, numbered.select("part", "id", words.alias("value")), SOURCES // 64, least=False)
    marked = reached.join(critical.select("id", F.lit(True).alias("critical")), "id", "left") \
        .select("part", "value", F.coalesce("critical", F.lit(False)).alias("critical"))
    counts = shipped(marked).mapInArrow(_bit_counts, "part long, place long, nodes long, critical long") \
        .groupBy("part", "place").agg(F.sum("nodes").alias("nodes"), F.sum("critical").alias("critical"))
    own = critical.select("id", F.lit(1).alias("own"))  # a source reaches itself, which does not count
    return numbered.join(counts, ["part", "place"]).join(own, "id", "left").select(
        "id", (F.col("nodes") - 1).alias("nodes"), (F.col("critical") - F.coalesce("own", F.lit(0))).alias("critical"))


def blocked_downstream_impact(tasks: DataFrame, latest: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per blocked task (latest report Blocked): tasks depending on it, and the critical ones."""
    blocked = latest.where(F.col("status_flag") == "Blocked").select(F.col("task_id").alias("id"), "project_id")
    critical = tasks.where(L.is_label("critical_flag", "Y")).select(F.col("task_id").alias("id")).distinct()
    counts = downstream_counts(blocked, storage.materialize(links(dependencies), "graph"), critical).select(
        F.col("id").alias("source"), F.col("nodes").alias("downstream_tasks"), F.col("critical").alias("critical_downstream"))
    out = blocked.join(counts, blocked["id"] == counts["source"], "left")
    return out.select(F.col("id").alias("task_id"), "project_id",
                      F.coalesce(F.col("downstream_tasks"), F.lit(0)).cast("bigint").alias("downstream_tasks"),
                      F.coalesce(F.col("critical_downstream"), F.lit(0)).cast("bigint").alias("critical_downstream"))
