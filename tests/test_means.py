"""Means of decimal columns."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.operators.aggregate import exact_mean


def test_only_groups_of_several_values_are_divided(spark):
    totals = [(Decimal("0.05"), 1), (Decimal("-10.00"), 3), (Decimal("0.01"), 2), (None, 0)]
    rows = spark.createDataFrame(totals, "total decimal(17,2), n long")
    mean = rows.select(exact_mean(F.col("total"), F.col("n"), DecimalType(7, 2)).alias("mean"))
    assert mean.dtypes == [("mean", "decimal(11,6)")]
    assert [r.mean for r in mean.collect()] == [Decimal("0.05"), Decimal("-3.333333"), Decimal("0.005"), None]
    assert "CASE WHEN (n" in mean._jdf.queryExecution().optimizedPlan().toString()
