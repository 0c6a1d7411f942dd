"""Every job over the extracts runs as built-in Spark expressions, without Python evaluation."""

import inspect
import os

import pytest

from tidyframe.plans import extract_jobs

WRITING = {
    "rejected_license_rows",
    "publish_snapshot",
    "script_snapshot",
    "publish_snapshot_atomic",
    "snapshot_catalog",
    "validation_report",
    "validation_gate",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(extract_jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == extract_jobs.__name__ and name not in WRITING
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(extract_jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
