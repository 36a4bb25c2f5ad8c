"""Risk scoring: weighted threshold ladders described as data.

A model is a list of factors (input, comparison, cut points with their points,
fallback points, weight) and category bands. ``score_column`` compiles a model
to one Column expression, so the first-generation model, the shipped model,
the calibrated model and the scorecard share one builder, and scoring stays a
narrow projection (no shuffle).

Blocked % is compared exactly: 100·blocked/total ≥ c is evaluated as
100·blocked·q ≥ p·total for the cut c = p/q, never on a rounded percentage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ratio:
    """A percentage input 100·num/den, NULL when den is NULL or 0."""

    num: str
    den: str


@dataclass(frozen=True)
class Factor:
    """One weighted factor: the first step whose comparison holds gives the points."""

    name: str
    value: str | Ratio
    weight: str
    op: str  # ">=", ">" or "<"
    steps: tuple[tuple[object, int], ...]
    otherwise: int
    null_as: object = None  # value used in place of NULL before comparing


@dataclass(frozen=True)
class RiskModel:
    factors: tuple[Factor, ...]
    bands: tuple[tuple[str, object, str], ...]  # (op, cut, category), first match wins
    default_band: str = "Low Risk"
    name: str = field(default="model")


# The shipped four-factor model: weights 0.40 / 0.30 / 0.20 / 0.10,
# cut points as (threshold, points), first match wins, NULL takes the last.
SHIPPED_MODEL = RiskModel(
    name="shipped",
    factors=(
        Factor("delay_days", "actual_delay_days", "0.40", ">=",
               (("96", 100), ("66", 75), ("40", 50), ("20", 25)), 10),
        Factor("blocked_pct", Ratio("blocked_tasks_count", "total_tasks"), "0.30", ">=",
               (("14.4", 100), ("12.6", 70), ("11.8", 40), ("9.0", 20)), 5),
        Factor("work_stop_days", "work_stop_days", "0.20", ">=",
               (("80", 100), ("74", 70), ("62", 40), ("54", 20)), 5),
        Factor("open_issues", "open_issues", "0.10", ">=",
               (("33", 100), ("30", 70), ("27", 40), ("23", 20)), 5),
    ),
    bands=((">=", "60", "High Risk"), (">=", "35", "Medium Risk")),
)

# The first six-factor model, computed by the build before the shipped model
# replaces it. Its points are already scaled, so scores span 3.15..18.50.
FIRST_MODEL = RiskModel(
    name="first",
    factors=(
        Factor("delay_days", "actual_delay_days", "0.25", ">",
               (("90", 25), ("60", 20), ("30", 15), ("0", 10)), 0),
        Factor("blocked_pct", Ratio("blocked_tasks_count", "total_tasks"), "0.20", ">",
               (("30", 20), ("20", 15), ("10", 10)), 5),
        Factor("open_issues", "open_issues", "0.20", ">",
               (("20", 20), ("10", 15), ("5", 10)), 5),
        Factor("material_labour_delays", "material_labour_delays", "0.15", ">",
               (("100", 15), ("50", 10)), 5),
        Factor("work_stop_days", "work_stop_days", "0.10", ">",
               (("100", 10), ("50", 7), ("20", 5)), 2),
        Factor("velocity", "velocity_raw", "0.10", "<",
               (("0.7", 10), ("0.85", 7), ("1.0", 5)), 2, null_as="1"),
    ),
    bands=((">", "60", "High Risk"), (">", "30", "Medium Risk")),
)


def _compare(value: Column, op: str, cut: Column) -> Column:
    if op == ">=":
        return value >= cut
    if op == ">":
        return value > cut
    if op == "<":
        return value < cut
    raise ValueError(op)


def _literal(cut: object) -> Column:
    if isinstance(cut, Column):
        return cut
    if isinstance(cut, float):
        return F.lit(cut)
    d = Decimal(str(cut))
    exp = -d.as_tuple().exponent if d.as_tuple().exponent < 0 else 0
    return F.lit(d).cast(f"decimal({max(len(d.as_tuple().digits), exp + 1) + 1},{exp})")


def _ratio_condition(r: Ratio, op: str, cut: object) -> Column:
    num, den = F.col(r.num).cast("decimal(38,0)"), F.col(r.den).cast("decimal(38,0)")
    if isinstance(cut, (Column, float)):
        value = F.col(r.num).cast("double") * 100.0 / F.col(r.den).cast("double")
        cond = _compare(value, op, _literal(cut))
    else:
        frac = Fraction(Decimal(str(cut)))
        lhs = num * F.lit(100 * frac.denominator).cast("decimal(38,0)")
        rhs = den * F.lit(frac.numerator).cast("decimal(38,0)")
        cond = _compare(lhs, op, rhs)
    return F.when((den.isNull()) | (den == 0), F.lit(False)).otherwise(cond)


def factor_value(f: Factor) -> Column:
    """The factor's input as a double (blocked % unrounded), NULL kept."""
    if isinstance(f.value, Ratio):
        den = F.col(f.value.den).cast("double")
        return F.when(den > 0, F.col(f.value.num).cast("double") * 100.0 / den)
    return F.col(f.value).cast("double")


def factor_points(f: Factor, cuts: list[object] | None = None) -> Column:
    """Points of one factor; ``cuts`` replaces the model's thresholds when given."""
    out = None
    for i, (cut, pts) in enumerate(f.steps):
        c = cuts[i] if cuts is not None else cut
        if isinstance(f.value, Ratio):
            cond = _ratio_condition(f.value, f.op, c)
        else:
            v = F.col(f.value)
            if f.null_as is not None:
                v = F.coalesce(v.cast("decimal(38,18)"), _literal(f.null_as))
            cond = _compare(v, f.op, _literal(c))
        out = F.when(cond, F.lit(pts)) if out is None else out.when(cond, F.lit(pts))
    return out.otherwise(F.lit(f.otherwise)).cast("int")


def contribution(f: Factor, points: Column) -> Column:
    return (points * F.lit(Decimal(f.weight)).cast("decimal(3,2)")).cast("decimal(10,2)")


def score_column(model: RiskModel, cuts: dict[str, list[object]] | None = None) -> Column:
    """Weighted sum of the factor points, rounded half-up to 2 places."""
    total = None
    for f in model.factors:
        part = factor_points(f, cuts.get(f.name) if cuts else None) * F.lit(Decimal(f.weight)).cast("decimal(3,2)")
        total = part if total is None else total + part
    return F.round(total, 2).cast("decimal(10,2)")


def category_column(model: RiskModel, score: Column) -> Column:
    out = None
    for op, cut, label in model.bands:
        cond = _compare(score, op, _literal(cut))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(model.default_band))


def rescore(df: DataFrame, model: RiskModel = SHIPPED_MODEL,
            cuts: dict[str, list[object]] | None = None) -> DataFrame:
    """Replace risk_score, then risk_category, from the stored metric columns."""
    scored = df.withColumn("risk_score", score_column(model, cuts))
    return scored.withColumn("risk_category", category_column(model, F.col("risk_score")))


def first_model_inputs(joined: DataFrame) -> DataFrame:
    """Adds the Material Delay + Labour Shortage count the first model reads."""
    return joined.withColumn("material_labour_delays",
                             F.col("material_delay_count") + F.col("labour_shortage_count"))


def scorecard(df: DataFrame, model: RiskModel = SHIPPED_MODEL) -> DataFrame:
    """One row per project and factor: value, points, weight and contribution."""
    rows = []
    for f in model.factors:
        pts = factor_points(f)
        rows.append(F.struct(
            F.lit(f.name).alias("factor"),
            factor_value(f).alias("value"),
            pts.alias("points"),
            F.lit(Decimal(f.weight)).cast("decimal(10,2)").alias("weight"),
            contribution(f, pts).alias("contribution"),
        ))
    return df.select("project_id", F.inline(F.array(*rows)))
