"""Every job with reference SQL equals that SQL run in DuckDB."""

import pytest

from oracle_compare import compare, duckdb_connection
from starloom import jobs
from starloom.oracle import ORACLE_SQL

SCALES = ("sf0.001", "odd")
# Entry points that write are compared in their own tests; these are the lazy jobs.
JOB_NAMES = sorted(n for n in ORACLE_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duckdb_connection(f"{data_root}/{s}") for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", JOB_NAMES)
def test_matches_reference_sql(spark, data_root, connections, name, scale):
    df = getattr(jobs, name)(spark, f"{data_root}/{scale}")
    assert compare(df, connections[scale], ORACLE_SQL[name]) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    for entity in ("ss_store_sk", "ss_customer_sk", "ss_item_sk"):
        exact = getattr(jobs, {"ss_store_sk": "daily_store", "ss_customer_sk": "daily_customer",
                               "ss_item_sk": "daily_item"}[entity])(spark, folder)
        approx = getattr(jobs, {"ss_store_sk": "approx_daily_store_distinct",
                                "ss_customer_sk": "approx_daily_customer_distinct",
                                "ss_item_sk": "approx_daily_item_distinct"}[entity])(spark, folder)
        joined = approx.join(exact, ["ss_d_date", entity]).collect()
        assert len(joined) == exact.count() == approx.count()
        for col in [c for c in approx.columns if c.startswith("approx_dist_")]:
            exact_col = col.replace("approx_dist_", "cnt_dist_")
            errors = [abs(r[col] - r[exact_col]) / r[exact_col] for r in joined]
            assert max(errors) <= 0.2
            assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
