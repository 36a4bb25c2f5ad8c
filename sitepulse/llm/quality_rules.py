"""Quality rules whose cutoffs carry a guarantee: how many good documents they may reject.

Every rule compares one share of a text (symbols, repeated words, repeated lines,
capitals, word length) with a cutoff. Cutoffs are chosen per stratum on labelled
documents, one after the other: the bad documents and half of the good ones tell which
cutoff to tighten next, and the other half tells whether the rules together may go that far.
There, the exact binomial tail tells how likely the observed number of rejected good
documents would be if the true rejection rate were above the limit. The first step for
which that is not unlikely enough ends the search. As the second half has no say in the
order of the steps, only the number of strata has to be corrected for. A stratum with too
few labels to prove anything (about 170 good ones, if there are four strata) gets no cutoff,
so nothing is rejected there by these rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.sources.storage import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Two counts whose quotient each rule measures, and the cutoffs tried: a text above the cutoff fails the rule.
RULES = {
    "symbols per word": ("n_symbols", "n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "repeated words": ("n_repeat_words", "n_words", [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5]),
    "repeated lines": ("n_dup_lines", "n_lines", [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "capital letters": ("n_capitals", "word_chars", [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5]),
    "long words": ("word_chars", "n_words", [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
    "short words": ("n_words", "word_chars", [0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.7]),
}

#: Stands for the level of a rule without a cutoff; above all levels.
OFF = 99

COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Count the words inside three-word windows that occur at least twice in ``_words``.

    Each step is a column of its own, so that no function inside a lambda is computed
    anew for every element.
    """
    places = F.sequence(F.lit(0), F.size("_words") - 3)
    windows = F.transform(places, lambda i: F.xxhash64(
        F.col("_words")[i], F.col("_words")[i + 1], F.col("_words")[i + 2]))
    ranked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # neighbours in sorted order with equal hashes are repeats; both are taken
    pair = lambda k: F.when(F.col("_ranked")[k]["h"] == F.col("_ranked")[k - 1]["h"],
                            F.array(F.col("_ranked")[k]["i"], F.col("_ranked")[k - 1]["i"]))
    again = F.flatten(F.array_compact(F.transform(F.sequence(F.lit(1), F.size("_ranked") - 1), pair)))
    covered = F.array_distinct(F.flatten(F.transform("_again", lambda i: F.array(i, i + 1, i + 2))))
    return (rows.withColumn("_windows", F.when(F.size("_words") > 3, windows))
            .withColumn("_ranked", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ranked))
            .withColumn("_again", F.when(F.col("_ranked").isNotNull(), again))
            .withColumn("n_repeat_words", F.when(F.col("_again").isNotNull(), F.size(covered)).otherwise(0).cast("long"))
            .drop("_windows", "_ranked", "_again"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use. NULL texts count as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    split = docs.withColumns({"_words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), "_lines": lines})
    return (_with_repeats(split)
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
            .drop("_words", "_lines"))


def _tail(k: str, n: str, rate: float) -> Column:
    """Natural logarithm of the chance of at most ``k`` successes in ``n`` draws at ``rate``."""
    step = f"s.term + ln(({n} - j + 1) / j) + ln({rate}D / (1 - {rate}D))"
    return F.expr(f"""aggregate(
        if({k} > 0, sequence(1L, {k}), cast(array() as array<bigint>)),
        named_struct('term', {n} * ln(1 - {rate}D), 'total', {n} * ln(1 - {rate}D)),
        (s, j) -> named_struct('term', {step},
            'total', greatest(s.total, {step}) + log1p(exp(-abs(s.total - ({step}))))),
        s -> s.total)""")


def cutoffs(counts: DataFrame, labels: DataFrame, rejected: float = 0.05,
            doubt: float = 0.05, price: int = 10) -> DataFrame:
    """(stratum, limits): per stratum of ``counts``, the chosen cutoff of each rule that has one.

    With probability 1 - ``doubt``, the rules together reject at most the share
    ``rejected`` of the good documents of any stratum. Each step takes the cutoff after which
    most labelled bad documents are rejected, each good one counting ``price`` times
    against it; ties go to the loosest.
    """
    scratch = Scratch(counts.sparkSession, "cutoffs")
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    above = F.array(*(F.size(F.filter(F.array(*map(F.lit, tried)), lambda c: c < F.try_divide(over, under)))
                      for over, under, tried in RULES.values()))
    good, second = F.col("quality") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    seen = scratch.save("labelled", counts.join(marks, "doc_id").groupBy("stratum", above.alias("above")).agg(
        F.count_if(~good).alias("bad"), F.count_if(good & ~second).alias("chosen_on"), F.count_if(good & second).alias("proven_on")))
    strata = seen.where("proven_on > 0").select("stratum").distinct().count()

    def proven(k: str, n: str) -> Column:
        return F.when(F.col(k) <= rejected * F.col(n), _tail(k, n, rejected) <= F.log(F.lit(doubt / max(strata, 1))))

    # A rule's level is how many of its cutoffs a text must be above to fail. Texts that fail
    # already count at the level OFF of every rule, so sums from there down cover all rules together.
    off = F.array_repeat(F.lit(OFF), len(RULES))
    fails = F.exists(F.zip_with("above", "levels", lambda a, level: a >= level), lambda x: x)
    every = Window.partitionBy("stratum", "rule")
    down = every.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.col("bad") - 2 * price * F.col("chosen_on")
    steps = [seen.select(F.col("stratum").alias("of")).distinct().withColumn("levels", off)]
    while len(steps) == 1 or not steps[-1].isEmpty():
        options = (seen.join(steps[-1], F.col("stratum").eqNullSafe(F.col("of")))
                   .select("stratum", "levels", "bad", "chosen_on", "proven_on",
                           F.posexplode(F.when(fails, off).otherwise(F.col("above"))).alias("rule", "level"))
                   .groupBy("stratum", "levels", "rule", "level")
                   .agg(*(F.sum(c).alias(c) for c in ("bad", "chosen_on", "proven_on")))
                   .withColumns({"n_chosen_on": F.sum("chosen_on").over(every), "n_proven_on": F.sum("proven_on").over(every)})
                   .withColumns({c: F.sum(c).over(down) for c in ("bad", "chosen_on", "proven_on")}))
        best = (options.where((F.col("level") > 0) & (gain > 0)).where(proven("chosen_on", "n_chosen_on"))
                .groupBy("stratum", "levels")
                .agg(F.max(F.struct(gain.alias("gain"), "level", "rule", "proven_on", "n_proven_on")).alias("best"))
                .select("stratum", "levels", "best.*"))
        tighter = F.transform("levels", lambda level, i: F.when(i == F.col("rule"), F.col("level")).otherwise(level))
        steps.append(scratch.save(f"step-{len(steps)}", best.where(F.col("level") < OFF).where(proven("proven_on", "n_proven_on"))
                                  .select(F.col("stratum").alias("of"), tighter.alias("levels"))))
    taken = reduce(DataFrame.union, (step.withColumn("step", F.lit(i)) for i, step in enumerate(steps[1:])))
    limits = F.map_from_entries(F.array_compact(F.array(*(
        F.when(F.col("levels")[i] < OFF, F.struct(F.lit(name).alias("rule"), F.array(*map(F.lit, tried))[F.col("levels")[i] - 1].alias("cutoff")))
        for i, (name, (_, _, tried)) in enumerate(RULES.items())))))
    return taken.groupBy(F.col("of").alias("stratum")).agg(F.max_by("levels", "step").alias("levels")) \
        .select("stratum", limits.alias("limits"))


def quality_rules(docs: DataFrame, labels: DataFrame, carry: list[str], stratum: str = "lang",
                  text: str = "text", **guarantee) -> DataFrame:
    """Judge every row of ``docs``; ``labels`` (doc_id, quality) marks good (1) and bad (0) documents.

    Returns the columns ``carry`` with the text's counts, ``base_failed`` (under 50
    words, or over half of them in repeated three-word windows) and ``kept``. NULL and
    empty texts have no words and fail. Rows without a stratum form one of their own.
    Repeated rows are judged alike, each for itself; a document labelled twice takes
    the lower label. ``guarantee`` sets the limits described at :func:`cutoffs`.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = docs.select(F.col("doc_id"), F.col(stratum).alias("stratum"), F.col(text).alias("judged"),
                       *(F.col(c).alias(h) for h, c in held.items()))
    table = scratch.save("counts", measured(rows, "judged").drop("judged"))
    limits = scratch.save("limits", cutoffs(table, labels, **guarantee).withColumnRenamed("stratum", "of"))
    failed = F.array_compact(F.array(*(
        F.when(F.try_divide(over, under) > F.col("limits")[name], F.lit(name))
        for name, (over, under, _) in RULES.items())))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (table.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumns({"base_failed": base, "failed_rules": F.coalesce(failed, F.array().cast("array<string>"))})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .select(*(F.col(h).alias(c) for h, c in held.items()), *COUNTS, "base_failed", "failed_rules", "kept"))
