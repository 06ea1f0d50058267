"""Parquet sinks that replace a table's content."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnsafeTarget(ValueError):
    """The output path would overwrite (part of) an input."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    if "://" in p:
        return p
    return os.path.abspath(p)


def ensure_not_input(target: str, inputs: Iterable[str]) -> None:
    """Refuse a target equal to an input, or one that contains an input.

    Overwriting such a target would delete data the job is still reading.
    """
    t = _norm(target)
    for src in inputs:
        s = _norm(src)
        if t == s or s.startswith(t + "/"):
            raise UnsafeTarget(f"refusing to write {target!r}: it holds input {src!r}")


def write_table(df: DataFrame, path: str, files: int | None = None,
                partition_by: Sequence[str] | None = None, files_per_value: int | None = None,
                inputs: Iterable[str] = (), replace_partitions: bool = False) -> None:
    """Replace the content of `path` with `df` as Parquet.

    By default every task writes its own file, so the write is as parallel as
    the plan feeding it. `files` repartitions to that many files first.

    With `partition_by`, rows are first rebalanced by the partition columns: small
    values share a task, and a value that exceeds the session's advisory partition
    size is split over several tasks and files. `files_per_value` fixes the number of
    tasks for each value instead, by a salt.

    With `replace_partitions`, only the partitions `df` holds rows for are
    replaced (dynamic partition overwrite); the others stay as they are.

    An overwrite first empties the folder, so a stopped one can leave it empty until the
    job is run again.
    """
    ensure_not_input(path, inputs)
    if partition_by:
        columns = [F.col(c) for c in partition_by]
        if files_per_value:
            salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
            df = df.repartition(*columns, salt)
        else:
            df = df.hint("rebalance", *columns)
    elif files:
        df = df.repartition(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    writer.parquet(path)


def run_together(jobs: Sequence[Callable[[], None]], parallel: int = 4) -> None:
    """Run jobs that don't depend on each other at the same time, so that one fills the
    executors that another leaves idle. Any failure is raised after the others finish."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(inheritable_thread_target(job)) for job in jobs]
    for f in futures:
        f.result()


def write_tables(targets: Sequence[tuple[DataFrame, str]], parallel: int = 4,
                 files: int | None = None, inputs: Iterable[str] = ()) -> None:
    """Write several independent tables as concurrent Spark jobs.

    Small dimension-sized jobs leave most executors idle when run one after
    another; submitting them together lets the scheduler overlap them. Any
    failure is raised after the others finish.
    """
    inputs = list(inputs)
    if parallel <= 1 or len(targets) <= 1:
        for df, path in targets:
            write_table(df, path, files=files, inputs=inputs)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write_table, df, path, files, None, None, inputs)
                   for df, path in targets]
        for f in futures:
            f.result()
