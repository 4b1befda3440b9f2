"""Plan shape: batch jobs stay in the JVM and never funnel event rows through one partition."""

import pytest

from fareline.plans import log_jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [log_jobs.tip_percent, log_jobs.trip_deltas, log_jobs.geo_heatmap])
def test_no_python_and_no_single_partition(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    assert "SinglePartition" not in plan
