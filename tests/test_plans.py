"""Physical-plan properties: no cross products, no Python in the hot path,
pruned scans and a single window for the moving averages."""

import pytest

from starloom import jobs
from starloom.oracle import ORACLE_SQL


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted({n for n in ORACLE_SQL if hasattr(jobs, n)}
                                        | {"approx_daily_store_distinct"}))
def test_no_cartesian_product_or_python(spark, data_root, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert operator not in plan, (name, operator)


def test_moving_averages_use_one_window(spark, data_root):
    plan = executed_plan(jobs.moving_averages(spark, f"{data_root}/sf0.001"))
    assert plan.count("Window [") == 1


def test_report_reads_only_needed_fact_columns(spark, data_root):
    df = jobs.top_products(spark, f"{data_root}/sf0.001")
    plan = executed_plan(df)
    fact_scans = [line for line in plan.splitlines() if "store_sales" in line and "FileScan" in line]
    assert fact_scans
    for line in fact_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "ss_net_profit" not in schema and "ss_ticket_number" not in schema
