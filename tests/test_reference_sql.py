"""Every job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from sitepulse import sql as refsql
from sitepulse.plans import jobs
from tests.compare import assert_same, duck
from tests.conftest import feeds_dir

ORDERED = {"project_risk_summary", "risk_spread", "top_risky_projects", "preview_progress"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", refsql.names())
def test_job_matches_reference_sql(spark, name, folder):
    root = feeds_dir(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), refsql.reference_sql(name), ordered=name in ORDERED)
