"""Physical-plan checks: no Python evaluation and no Cartesian products in the jobs."""

import pytest

from creditlens import jobs
from tests.compare import data_dir

JOBS = ["bank_statement_features", "financial_features", "grade_features", "bureau_features_by_loan",
        "workbook_features", "workbook_monthly_matrix", "bureau_features_by_request", "workbook_history_for_loans"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_statement_scan_prunes_columns(spark):
    df = jobs.statement_rollup(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dms_id" not in plan.split("ReadSchema")[1].split("\n")[0]
