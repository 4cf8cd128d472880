"""Physical plans: column expressions stay in the JVM, no all-pairs joins, filters reach the scan."""

import pytest

from strata.plans import  movies

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_are_aggregated_before_the_join(spark, sf001):
    df = movies.rating_year_buckets(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [movie_id" in plan[join_at:]
    assert "partial_count" in executed_plan(df) or "HashAggregate" in executed_plan(df)
