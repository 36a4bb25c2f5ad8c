"""Learned views of the portfolio with Spark ML.

Features are per-project or per-task aggregates built by the other operators;
models are Spark ML pipelines trained and applied on the executors, so
training data never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.operators import metrics, model, timeseries
from sitepulse.sources import storage

PROJECT_FEATURES = [
    "total_tasks", "critical_tasks_count", "avg_completion_pct", "avg_progress_velocity",
    "blocked_tasks_count", "completed_tasks_count", "in_progress_tasks_count",
    "material_delay_count", "labour_shortage_count", "weather_impact_count", "approval_pending_count",
    "total_issues", "high_severity_issues", "open_issues", "avg_approval_delay_days",
    "ncr_count", "rfi_count", "safety_count", "work_stop_days", "severe_weather_days", "avg_rainfall",
    "critical_dependencies", "actual_delay_days",
]


def _holdout(id_col: str, buckets: int = 10) -> F.Column:
    """Deterministic held-out split: ids ending in 0 are scored but not trained on."""
    return F.col(id_col) % buckets == 0


def _numeric_pipeline(features: list[str], classifier) -> Pipeline:
    imputed = [f"_{c}_f" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        classifier,
    ])


def project_features(projects: DataFrame, tasks: DataFrame, updates: DataFrame, issues: DataFrame,
                     weather: DataFrame, dependencies: DataFrame) -> DataFrame:
    """One row per project: stored metrics as doubles plus the reported status."""
    joined = metrics.project_metrics(metrics.joined_metrics(projects, tasks, updates, issues, weather, dependencies))
    return joined.select("project_id", "current_project_status",
                         *[F.col(c).cast("double").alias(c) for c in PROJECT_FEATURES])


def delay_risk_classifier(features: DataFrame) -> DataFrame:
    """Probability that each project is reported Delayed or Critical (logistic regression).

    Label 1 for Delayed/Critical, 0 for On Track; other statuses are scored but
    not trained on, nor are held-out projects (id ending in 0).
    """
    status = F.col("current_project_status")
    label = (F.when(L.is_label(status, "Delayed") | L.is_label(status, "Critical"), 1.0)
             .when(L.is_label(status, "On Track"), 0.0))
    data = storage.materialize(features.withColumn("label", label), "features")
    train = data.where(F.col("label").isNotNull() & ~_holdout("project_id"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0, probabilityCol="_prob")
    fitted = _numeric_pipeline(PROJECT_FEATURES, lr).fit(train)
    scored = fitted.transform(data)
    p = vector_to_array("_prob")[1]
    return scored.select("project_id", p.alias("p_off_track"),
                         F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


TASK_NUMERIC = ["wbs_level", "planned_duration_days", "critical", "p1", "a1", "p2", "a2", "p3", "a3",
                "gap1", "gap2", "blocked_early", "reasoned_early", "late_start_days"]


def task_overrun_features(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per task with at least three reports: its attributes and its first three reports only.

    The first three distinct reports come from a row_number window per task;
    nothing after the third report is used.
    """
    rows = model.distinct_progress(updates)
    w = Window.partitionBy("task_id").orderBy(F.col("update_date"), F.col("update_id"),
                                              F.col("actual_pct_complete").asc_nulls_first())
    first3 = rows.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= 3)
    status = L.canonical("status_flag", L.TASK_STATUSES)
    reason = L.reason_code("delay_reason_code")
    agg = first3.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("_reports"),
        *[F.max(F.when(F.col("_i") == i, F.col("planned_pct_complete").cast("double"))).alias(f"p{i}") for i in (1, 2, 3)],
        *[F.max(F.when(F.col("_i") == i, F.col("actual_pct_complete").cast("double"))).alias(f"a{i}") for i in (1, 2, 3)],
        *[F.max(F.when(F.col("_i") == i, F.col("update_date"))).alias(f"_d{i}") for i in (1, 2, 3)],
        F.min("actual_start_date").alias("_start"),
        F.count_if(status == "Blocked").cast("double").alias("blocked_early"),
        F.count_if(reason.isNotNull()).cast("double").alias("reasoned_early"),
    ).where(F.col("_reports") >= 3)
    t = model.dim_tasks(tasks).select("task_id", "task_category", "wbs_level", "planned_duration_days",
                                      "planned_start_date", "critical_flag")
    joined = agg.join(t, "task_id", "left")
    return joined.select(
        "task_id", F.coalesce(F.col("task_category"), F.lit("unknown")).alias("task_category"),
        F.col("wbs_level").cast("double").alias("wbs_level"),
        F.col("planned_duration_days").cast("double").alias("planned_duration_days"),
        F.when(F.col("critical_flag") == "Y", 1.0).otherwise(0.0).alias("critical"),
        "p1", "a1", "p2", "a2", "p3", "a3",
        F.datediff("_d2", "_d1").cast("double").alias("gap1"),
        F.datediff("_d3", "_d2").cast("double").alias("gap2"),
        "blocked_early", "reasoned_early",
        F.datediff("_start", "planned_start_date").cast("double").alias("late_start_days"))


def task_overrun_model(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Probability that a task finishes after its planned end, from its first three reports.

    Trained on completed tasks (label slip_days > 0) outside the held-out ids
    (ending in 0); every task with three reports is scored.
    """
    feats = task_overrun_features(tasks, updates)
    labels = timeseries.task_completion_slippage(tasks, updates).where(F.col("slip_days").isNotNull()) \
        .select("task_id", F.when(F.col("slip_days") > 0, 1.0).otherwise(0.0).alias("label"))
    data = storage.materialize(feats.join(labels, "task_id", "left"), "features")
    train = data.where(F.col("label").isNotNull() & ~_holdout("task_id"))
    imputed = [f"_{c}_f" for c in TASK_NUMERIC]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="task_category", outputCol="_cat_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat_i"], outputCols=["_cat_v"], handleInvalid="keep"),
        Imputer(inputCols=TASK_NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed + ["_cat_v"], outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           probabilityCol="_prob"),
    ])
    scored = pipeline.fit(train).transform(data)
    return scored.select("task_id", vector_to_array("_prob")[1].alias("p_overrun"))


SEGMENT_FEATURES = ["actual_delay_days", "blocked_pct", "work_stop_days", "open_issues", "avg_completion_pct",
                    "material_delay_count", "severe_weather_days"]


def project_segmentation(features: DataFrame, k: int = 4, seed: int = 7, starts: int = 5) -> DataFrame:
    """Behavioural segments of projects: k-means on standardised delay, blocking, weather and issue metrics.

    Each segment is labelled by the feature it most exceeds the portfolio on. One start of
    k-means may split a group and merge two others, so the closest of several ``starts`` is taken.
    """
    data = storage.materialize(features.withColumn(
        "blocked_pct", F.when(F.col("total_tasks") > 0, 100.0 * F.col("blocked_tasks_count") / F.col("total_tasks"))),
        "features")
    imputed = [f"_{c}_f" for c in SEGMENT_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=SEGMENT_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ])
    scaled = pipeline.fit(data).transform(data)
    fitted = [KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed + i).fit(scaled) for i in range(starts)]
    best = min(fitted, key=lambda m: round(m.summary.trainingCost, 6))  # equal ones differ in the last digits
    scored = best.transform(scaled)
    names = []
    for c in best.clusterCenters():
        top = max(range(len(SEGMENT_FEATURES)), key=lambda i: c[i])
        names.append(f"high {SEGMENT_FEATURES[top]}" if c[top] > 0.5 else "typical")
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("segment") + 1)
    z = vector_to_array("features")
    return scored.select("project_id", F.col("segment").cast("int").alias("segment"), label.alias("segment_label"),
                         *[F.col(c).alias(c) for c in SEGMENT_FEATURES],
                         F.sqrt(F.aggregate(F.transform(z, lambda x: x * x), F.lit(0.0), lambda a, b: a + b))
                         .alias("distance_from_portfolio_mean"))
