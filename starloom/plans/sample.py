"""Writing a smaller, key-consistent sample of the raw tables.

The fact keeps about 1 in 50 tickets with all their lines; customers and items
lose about 1 in 8 business ids and stores 1 in 10, all rows of an id together;
the calendar is copied whole. Each table is a filter over its own scan, so the
sample is five parallel map-only jobs with no shuffle, and the same seed picks
the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.sampling import drop_one_bucket, keep_one_bucket
from ..sources.parquet import read_raw
from ..sources.sinks import write_table
from .build import input_paths, table_counts

TICKET_BUCKETS = 50
# table -> (business id column, buckets: one bucket of ids is dropped)
DIMENSION_BUCKETS = {"store_customer": ("c_customer_id", 8),
                     "item": ("i_item_id", 8),
                     "store": ("s_store_id", 10)}


def sample_tables(raw, seed: int = 0) -> dict[str, DataFrame]:
    out = {"store_sales": keep_one_bucket(raw["store_sales"], "ss_ticket_number",
                                          TICKET_BUCKETS, seed)}
    for table, (business_id, m) in DIMENSION_BUCKETS.items():
        out[table] = drop_one_bucket(raw[table], business_id, m, seed)
    out["date_dim"] = raw["date_dim"]
    return out


def sample_dataset(spark: SparkSession, input_dir: str, output_dir: str,
                   seed: int = 0) -> DataFrame:
    """Write the five sampled tables as `<output_dir>/<table>` and count them back.

    Input columns and types are kept as they are (Parquet with Snappy).
    """
    raw = read_raw(spark, input_dir, project=False)
    out = output_dir.rstrip("/")
    for table, df in sample_tables(raw, seed).items():
        write_table(df, f"{out}/{table}", inputs=input_paths(input_dir))
    return table_counts(spark, out, list(raw.tables))
