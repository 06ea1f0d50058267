"""The warehouse build: five raw tables in, sixteen warehouse tables out.

Stages, each ending in a write that later stages read back (which also cuts
the lineage a lost executor would otherwise have to replay):

1. Read and validate the raw tables; check dimension keys (stop or warn).
2. Collect the four fact key sets in one pass over four fact columns and
   write them to the session's shared work folder. Conforming and auditing
   then join dimensions to these small sets instead of rescanning the fact.
3. Number the category, city and country values of the raw dimensions (a small
   table per attribute, kept in the warehouse for later loads) and write the three
   derived dimensions and the four conformed dimensions with those keys.
4. Enrich and write the fact. Its lookups are dimension-sized.
   The four audit tables are written alongside.
5. Aggregate the written fact into the three daily tables.
6. Compute the moving averages from the written store-level daily table.

Independent writes within a stage are submitted as concurrent Spark jobs.

A build follows its description (`spec.StarSpec`), so other stars get their tables the
same way; the numbers above are those of the retail star.

Every table is written with overwrite, so rerunning after a stop leaves the
same sixteen tables as an uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import enforce, key_check
from ..session import new_work_dir
from ..sources.parquet import RawTables, read_raw, table_path_candidates
from ..sources.sinks import ensure_not_input, write_table, write_tables
from ..spec import RETAIL, StarSpec
from .loads import BUILDING, BUILT, record
from .model import RetailModel


def input_paths(input_dir: str, spec: StarSpec = RETAIL) -> list[str]:
    paths = [input_dir]
    for t in spec.raw_tables:
        paths += table_path_candidates(input_dir, t)
    return paths


def table_counts(spark: SparkSession, folder: str, tables) -> DataFrame:
    """(table_name, row_count) of tables as read back from `folder`."""
    parts = [spark.read.parquet(f"{folder.rstrip('/')}/{t}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, input_dir: str, output_dir: str,
                    shuffle_partitions: int | None = None, mode: str = "raise",
                    spec: StarSpec = RETAIL, work_dir: str | None = None,
                    files: int | None = None, parallel: int = 4) -> DataFrame:
    """Build the warehouse and return (table_name, row_count) as read back.

    `mode` is "raise" to stop when a dimension key is not unique, or "warn" to
    carry on. `files` fixes the number of files per table (default: one per
    task). `work_dir` is where intermediate key sets go (default: a fresh
    folder under the session's checkpoint folder). `parallel` is how many
    independent writes are submitted at once.
    """
    ensure_not_input(output_dir, input_paths(input_dir, spec))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        raw = read_raw(spark, input_dir, spec.raw_tables)
        return build_from_raw(spark, raw, output_dir, mode, spec, work_dir, files, parallel)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def build_from_raw(spark: SparkSession, raw: RawTables, output_dir: str, mode: str = "raise",
                   spec: StarSpec = RETAIL, work_dir: str | None = None,
                   files: int | None = None, parallel: int = 4, fact_by_day: bool = False) -> DataFrame:
    """Build the warehouse from already-read raw tables (see `build_warehouse`).

    With `fact_by_day` the fact has one subfolder for each sale day, so that whole days
    can be replaced later (see `restate.restate_days`).
    """
    out = output_dir.rstrip("/")
    enforce(key_check(raw.tables, spec.key_checks), mode, "key check")

    # Loads that came before belong to the tables that are replaced now.
    record(spark, out, BUILDING)
    work = work_dir or new_work_dir(spark, "build")
    write_table(RetailModel(raw, spec).keysets, f"{work}/keysets")
    keysets = spark.read.parquet(f"{work}/keysets")

    model = RetailModel(raw, spec, keysets=keysets)
    write_tables([(model.value_keys(dd.output_table), f"{out}/_keys/{dd.output_table}")
                  for dd in spec.derived], parallel)
    value_keys = {dd.output_table: spark.read.parquet(f"{out}/_keys/{dd.output_table}")
                  for dd in spec.derived}

    model = RetailModel(raw, spec, keysets=keysets, value_keys=value_keys)
    write_tables([(model.derived(dd.output_table), f"{out}/{dd.output_table}")
                  for dd in spec.derived]
                 + [(model.dimension(d.name), f"{out}/{d.output_table}") for d in spec.dimensions]
                 + [(model.audit(d.name), f"{out}/{d.audit_table}") for d in spec.dimensions],
                 parallel, files)
    dims = {d.name: spark.read.parquet(f"{out}/{d.output_table}") for d in spec.dimensions}

    write_table(model.fact_with(dims), f"{out}/{spec.fact_output}", files=files,
                partition_by=[spec.date_col] if fact_by_day else None)

    fact = spark.read.parquet(f"{out}/{spec.fact_output}")
    write_tables([(model.daily(a.entity, source=fact), f"{out}/{a.output_table}")
                  for a in spec.daily], parallel, files)

    if spec.ma_output:
        store_daily = spark.read.parquet(f"{out}/{spec.daily_for(spec.ma_entity).output_table}")
        write_table(model.moving_averages(daily=store_daily), f"{out}/{spec.ma_output}", files=files)
    record(spark, out, BUILT)

    return table_counts(spark, out, spec.warehouse_tables)
