"""Calibration of the score's cut points from the data.

Dispersion decides which metrics vary enough across projects to be worth
scoring; quartiles give data-driven cut points. Both reduce one value per
project per metric (one row per project, so the unpivot is small) with
ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators import scoring
from sitepulse.sources import storage


def metric_values(df: DataFrame, metrics: dict[str, F.Column]) -> DataFrame:
    """Long form (project_id, metric, value double) of the given per-project metrics."""
    cols = [F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value")) for name, expr in metrics.items()]
    return df.select("project_id", F.inline(F.array(*cols)))


def metric_dispersion(long: DataFrame, min_cv: float = 15.0) -> DataFrame:
    """Per metric: n, min, max, mean, sample CV % and whether CV ≥ ``min_cv``."""
    v = F.col("value")
    agg = long.where(v.isNotNull()).groupBy("metric").agg(
        F.count(v).alias("n"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"), F.stddev_samp(v).alias("_sd"))
    cv = F.when((F.col("n") >= 2) & (F.col("mean_value") != 0), 100.0 * F.col("_sd") / F.col("mean_value"))
    return agg.select("metric", "n", "min_value", "max_value", "mean_value", cv.alias("cv_pct")) \
        .withColumn("keep", F.coalesce(F.col("cv_pct") >= min_cv, F.lit(False)))


PERCENTILES = (0.10, 0.25, 0.50, 0.75)


#: Bins that values are counted in before any are sorted.
BINS = 256


def exact_percentiles(long: DataFrame, shares: tuple[float, ...]) -> DataFrame:
    """(metric, share, value): percentiles of ``long`` (metric, value), interpolated between order statistics.

    Approximate quantiles cut each metric's values into bins of about equal size. Exact
    counts per bin tell which of them hold the wanted places, and only their values are
    sorted, so no task sees all values of a metric.
    """
    edges = long.groupBy("metric").agg(
        F.count("value").alias("n"), F.percentile_approx("value", [i / BINS for i in range(1, BINS)], 100 * BINS).alias("edges"))
    binned = long.join(edges, "metric").select(
        "metric", "value", F.size(F.filter("edges", lambda edge: edge <= F.col("value"))).alias("bin"))
    in_order = Window.partitionBy("metric").orderBy("bin")
    sizes = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("size")) \
        .withColumn("before", F.sum("size").over(in_order) - F.col("size"))
    place = F.col("share") * (F.col("n") - 1)
    places = edges.select("metric", "n", F.explode(F.array(*map(F.lit, shares))).alias("share")).select(
        "metric", "share", (place - F.floor(place)).alias("part"),
        F.posexplode(F.array(F.floor(place), F.ceil(place))).alias("upper", "place"))
    wanted = places.join(sizes, "metric").where("place >= before AND place < before + size") \
        .select("metric", "bin", "share", "part", "upper", (F.col("place") - F.col("before")).alias("place"))
    inside = Window.partitionBy("metric", "bin").orderBy("value")
    values = (binned.join(wanted.select("metric", "bin").distinct(), ["metric", "bin"], "left_semi")
              .groupBy("metric", "bin", "value").agg(F.count(F.lit(1)).alias("times"))
              .withColumn("upto", F.sum("times").over(inside)))
    found = wanted.join(values, ["metric", "bin"]).where("place >= upto - times AND place < upto")
    weight = F.when(F.col("upper") == 1, F.col("part")).otherwise(1 - F.col("part"))
    return found.groupBy("metric", "share").agg(F.sum(weight * F.col("value")).alias("value"))


def percentile_thresholds(long: DataFrame) -> DataFrame:
    """Per metric: P10, P25, P50, P75, linearly interpolated between order statistics."""
    known = storage.materialize(long.where("value IS NOT NULL").select("metric", "value"), "percentiles")
    found = exact_percentiles(known, PERCENTILES)
    return found.groupBy("metric").agg(*(
        F.max(F.when(F.col("share") == p, F.col("value"))).alias(f"p{int(p * 100)}") for p in PERCENTILES))


# Points of the calibrated ladders: (P75, P50, P25, P10) steps and the fallback.
CALIBRATED_POINTS = {
    "delay_days": ((100, 75, 50, 25), 10),
    "blocked_pct": ((100, 70, 40, 20), 5),
    "work_stop_days": ((100, 70, 40, 20), 5),
    "open_issues": ((100, 70, 40, 20), 5),
}


def calibrated_model() -> scoring.RiskModel:
    """The shipped model's weights and inputs with ladders over data cut points."""
    factors = []
    for f in scoring.SHIPPED_MODEL.factors:
        pts, fallback = CALIBRATED_POINTS[f.name]
        factors.append(scoring.Factor(f.name, f.value, f.weight, ">=",
                                      tuple(zip(("p75", "p50", "p25", "p10"), pts)), fallback))
    return scoring.RiskModel(tuple(factors), scoring.SHIPPED_MODEL.bands, name="calibrated")


def cut_points(cuts: DataFrame) -> dict[str, list[float | None]]:
    """The cut table (one row per metric, at most four rows) as literal cut lists.

    Only these sixteen numbers reach the driver; the projects never do.
    """
    rows = {r["metric"]: r for r in cuts.collect()}
    out = {}
    for f in calibrated_model().factors:
        r = rows.get(f.name)
        out[f.name] = [None if r is None or r[p] is None else float(r[p]) for p, _ in f.steps]
    return out


def apply_cuts(inputs: DataFrame, cuts: dict[str, list[float | None]]) -> DataFrame:
    """Score every project against data cut points with the shipped weights."""
    model = calibrated_model()
    literal = {name: [F.lit(c).cast("double") for c in values] for name, values in cuts.items()}
    return scoring.rescore(inputs, model, literal)
