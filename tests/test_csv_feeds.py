"""Feeds delivered as CSV give the same rows as their Parquet twins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import calibration
from sitepulse.sources.feeds import read_feed


def test_exact_percentiles_of_skewed_values(spark):
    values = {"same": [5.0] * 50, "one": [3.0], "two": [1.0, 2.0], "skew": [0.0] * 3000 + [float(i * i) for i in range(999)],
              "wide": [1e-9 * i for i in range(5000)] + [1e12]}
    long = spark.createDataFrame([(m, v) for m, vs in values.items() for v in vs], "metric string, value double")
    got = {(r.metric, r.share): r.value for r in calibration.exact_percentiles(long, (0.1, 0.5, 0.75, 1.0)).collect()}
    plain = {r.metric: r.p for r in long.groupBy("metric").agg(F.percentile("value", [0.1, 0.5, 0.75, 1.0]).alias("p")).collect()}
    assert got == pytest.approx({(m, s): v for m, vs in plain.items() for s, v in zip((0.1, 0.5, 0.75, 1.0), vs)}, rel=1e-12)
