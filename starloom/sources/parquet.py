"""Parquet sources: locate, read and validate the raw retail tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, IntegerType, LongType, ShortType, StructType
from pyspark.errors import AnalysisException

from .schemas import OTHER_NAMES, RAW_SCHEMAS

_WHOLE = (ByteType(), ShortType(), IntegerType(), LongType())  # from narrow to wide


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or carries it with another type."""


def table_path_candidates(folder: str, name: str) -> list[str]:
    """A table is either a single file `<name>.parquet` or a folder `<name>/`; the names that
    source systems use for it come after its own."""
    base = folder.rstrip("/")
    return [path for n in (name, *OTHER_NAMES.get(name, ())) for path in (f"{base}/{n}.parquet", f"{base}/{n}")]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from `folder`, accepting either layout."""
    errors = []
    for path in table_path_candidates(folder, name):
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:  # path missing: try the next layout
            errors.append(str(exc).splitlines()[0])
    raise FileNotFoundError(f"table {name!r} not found in {folder!r}: {errors}")


def fits(actual: DataType, declared: DataType) -> bool:
    """Whether every value of `actual` is one of `declared`: the same type or a narrower whole number."""
    if actual in _WHOLE and declared in _WHOLE:
        return _WHOLE.index(actual) <= _WHOLE.index(declared)
    return actual == declared


def validate_schema(df: DataFrame, declared: StructType, table: str) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif not fits(actual[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_validated(spark: SparkSession, folder: str, name: str,
                   declared: StructType | None = None, project: bool = True) -> DataFrame:
    """Read a table, check it against its declared schema and optionally keep
    only the declared columns, in declared order and with the declared types.
    A table that nothing declares is taken as it is."""
    declared = declared if declared is not None else RAW_SCHEMAS.get(name)
    df = read_table(spark, folder, name)
    if declared is None:
        return df
    validate_schema(df, declared, name)
    if project:
        actual = df.schema
        df = df.select(*[F.col(f.name) if actual[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)
                         for f in declared.fields])
    return df


@dataclass
class RawTables:
    """The five raw inputs of the warehouse job, keyed by table name."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def items(self):
        return self.tables.items()


def read_raw(spark: SparkSession, folder: str, names=None, project: bool = True) -> RawTables:
    names = list(names) if names is not None else list(RAW_SCHEMAS)
    return RawTables({n: read_validated(spark, folder, n, project=project) for n in names})


def scan_report(raw: RawTables) -> DataFrame:
    """One row per table: its row count and column count.

    Each count is a single-pass aggregate; the five one-row results are unioned,
    so nothing but five rows ever reaches the driver.
    """
    parts = []
    for name, df in raw.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
