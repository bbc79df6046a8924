"""Plan shape of every report: no cross joins and no Python in the data path."""

import inspect

import pytest

from compare import data_dir
from stockyard.plans import reports

LEARNED = {"customer_rfm_clusters", "late_delivery_model"}


def needed(function):
    return [p for p in inspect.signature(function).parameters.values() if p.default is p.empty]


NAMES = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
               if f.__module__ == reports.__name__ and not n.startswith("_") and n not in LEARNED and len(needed(f)) == 2)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_cross_join_or_python(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan
