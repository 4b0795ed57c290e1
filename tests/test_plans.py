"""Plan checks over every job: no Python functions, no cross products, no unpartitioned windows."""

import os
import re

import pytest

from skyledger import jobs

JOBS = sorted(n for n in dir(jobs) if n.endswith("_job"))
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf0001, name, tmp_path):
    kwargs = {"store": str(tmp_path / "store")} if "store" in getattr(jobs, name).__code__.co_varnames else {}
    df = getattr(jobs, name)(spark, sf0001, **kwargs)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), "window without a partition"
