"""Mixing sources to target weights: whole copies first, then a Pareto sample of documents.

A source's target divided by its size is how often each of its documents should be
taken. The whole part of that number is given to every document. For the rest,
documents draw a random number and are ranked by its odds, divided by the odds of
their inclusion (Pareto order sampling); the first in rank are taken until the words
still missing are reached. The last place goes to the document that fits best.
Inclusion is in proportion to a document's weight; without weights, all documents of a
source are equally likely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.sources.storage import Scratch

#: Ranks are first counted in so many steps per source, so that only one step's documents need sorting.
STEPS = 4096


def source_targets(sizes: DataFrame, weights: list[int], most: float) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources, in code-point order with NULL last, get ``weights`` in turn and share the
    sum of all sizes by them. A target stops at ``most`` times its source's size, and
    what is left over goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = total.withColumn("weight", F.array(*map(F.lit, weights))[turn % len(weights)].cast("double")) \
        .withColumn("most", F.col("source_size") * float(most))
    # Filled in order of most / weight, the level per unit of weight rises while sources are
    # full and falls after; its peak is where it settles.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _rank(chance: Column) -> Column:
    """Pareto ranking variable q / (1 + q) in (0, 1), of inclusion probability ``chance``."""
    draw = F.col("draw")
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return odds / (1 + odds)


def _levels(drawn: DataFrame, scratch: Scratch) -> DataFrame:
    """(level_of, level): per source, the inclusion probability that a unit of weight gives.

    The expected words are then the missing ones. As no probability exceeds 1, each round
    sets documents that are certain apart and spreads what they leave over the others.
    """
    certain = F.coalesce(F.col("doc_weight") * F.col("level") >= 1, F.lit(False))
    levels = drawn.select(F.col("of").alias("level_of")).distinct().withColumn("level", F.lit(0.0))
    counts = [-1]  # certain documents in each round
    while len(counts) < 3 or counts[-1] > counts[-2]:
        levels = scratch.save(f"levels-{len(counts)}", (
            drawn.join(levels, F.col("of").eqNullSafe(F.col("level_of"))).groupBy("level_of", "level", "missing").agg(
                F.count_if(certain).alias("sure"), F.sum(F.when(certain, F.col("size")).otherwise(0)).alias("words"),
                F.sum(F.when(~certain, F.col("size") * F.col("doc_weight"))).alias("free"))
            .select("level_of", F.coalesce((F.col("missing") - F.col("words")) / F.col("free"), "level").alias("level"), "sure")))
        counts.append(levels.agg(F.coalesce(F.sum("sure"), F.lit(0))).first()[0])
        levels = levels.drop("sure")
    return levels


def mix(docs: DataFrame, carry: list[str], weights: list[int] = [5, 2, 1], most: int = 3, seed: int = 0,
        text: str = "text", doc_weight: Column | str | None = None) -> DataFrame:
    """Decide how many copies of each row of ``docs`` (doc_id, source, text) a mix takes.

    Returns the columns ``carry`` with ``size`` (words; NULL texts have none),
    ``source_size``, ``target`` (words wanted from the source) and ``copies``, at most
    ``most``. A source's copies add up to its target but for what no single document can
    fill. The draw depends on ``doc_id`` and ``seed`` alone, so reruns agree, and rows that
    repeat an id are taken alike. Documents without words get their source's whole copies.
    NULL is a source like any other.

    ``doc_weight`` tells how likely documents are drawn beyond the whole copies,
    relative to others of their source. Without a positive weight they are not drawn.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    weighed = doc_weight is not None
    weight = F.col(doc_weight) if isinstance(doc_weight, str) else doc_weight if weighed else F.lit(1)
    unit = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    sized = scratch.save("sizes", docs.select(
        *(F.col(c).alias(h) for h, c in held.items()), F.col("doc_id").alias("id"), "source", words.alias("size"),
        unit.alias("draw"), weight.cast("double").alias("doc_weight")))
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = scratch.save("targets", source_targets(sized, weights, most)
                           .withColumn("whole", F.least(F.floor(share), F.lit(most)))
                           .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
                           .withColumn("rest", share - F.col("whole"))
                           .withColumnRenamed("source", "of"))
    ranked, chance = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))), F.col("rest")
    drawn = (F.col("rest") > 0) & F.col("size").between(1, F.col("missing")) & (F.col("doc_weight") > 0)
    if weighed:
        ranked = ranked.join(_levels(ranked.where(drawn), scratch), F.col("of").eqNullSafe(F.col("level_of")), "left")
        chance = F.least(F.col("doc_weight") * F.col("level"), F.lit(1 - 1e-9))
    ranked = (ranked.withColumn("rank", F.when(drawn, _rank(chance)))
              .withColumn("step", F.floor(F.col("rank") * STEPS)))

    # the step of ranks in which a source's missing words are exceeded, if any, and the words before it
    up_to = Window.partitionBy("of").orderBy("step")
    steps = (ranked.where("rank IS NOT NULL").groupBy("of", "step", "missing").agg(F.sum("size").alias("words"))
             .withColumn("total", F.sum("words").over(up_to)))
    over = F.when(F.col("total") > F.col("missing"), F.struct("step", (F.col("total") - F.col("words")).alias("before")))
    edge = scratch.save("edges", steps.groupBy(F.col("of").alias("edge_of")).agg(
        F.min(over)["step"].alias("edge"), F.coalesce(F.min(over)["before"], F.sum("words")).alias("before")))
    placed = ranked.join(edge, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    within = Window.partitionBy("of").orderBy("rank", "id")
    last = (placed.where("step = edge").withColumn("reached", F.col("before") + F.sum("size").over(within))
            .where("reached <= missing").groupBy(F.col("of").alias("last_of"))
            .agg(F.max(F.struct("rank", "id")).alias("last"), F.max("reached").alias("reached")))
    last = scratch.save("last", edge.join(last, F.col("edge_of").eqNullSafe(F.col("last_of")), "left")
                        .select(F.col("edge_of").alias("last_of"), "last", F.coalesce("reached", "before").alias("reached")))
    placed = placed.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left")
    first = F.col("rank").isNotNull() & (F.col("edge").isNull() | (F.col("step") < F.col("edge")) | F.coalesce(
        (F.col("step") == F.col("edge")) & (F.struct("rank", "id") <= F.col("last")), F.lit(False)))
    taken = placed.withColumn("first", first)

    # of the documents left, the one nearest to the words still missing, if it helps; where all
    # documents are longer than what is missing, nothing is reached yet
    gap = F.col("missing") - F.coalesce("reached", F.lit(0))
    left = taken.where(~F.col("first") & (F.col("doc_weight") > 0) & (F.abs(gap - F.col("size")) < gap))
    fits = scratch.save("fits", left.groupBy(F.col("of").alias("fit_of"))
                        .agg(F.min(F.struct(F.abs(gap - F.col("size")).alias("off"), "rank", "id"))["id"].alias("fit")))
    extra = F.col("first") | F.coalesce(F.col("id") == F.col("fit"), F.lit(False))
    return (taken.join(fits, F.col("of").eqNullSafe(F.col("fit_of")), "left")
            .select(*(F.col(h).alias(c) for h, c in held.items()), "size", "source_size", "target",
                    (F.col("whole") + extra.cast("long")).alias("copies")))
