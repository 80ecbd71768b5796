"""Physical-plan properties of the cleansing and mart jobs."""

from ledgerlake.operators.marts import build_marts
from ledgerlake.plans.inputs import silver_frames


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm_without_cartesian_products(spark, sf0001):
    silver = silver_frames(spark, sf0001)
    for name, mart in build_marts(silver, "2025-01-31").items():
        plan = _plan(mart)
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                       "ArrowEvalPython"):
            assert banned not in plan, f"{name}: {banned}"
