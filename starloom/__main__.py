"""Command line: build, report on and sample a retail warehouse.

    python -m starloom build   <input> <output> [--shuffle-partitions N] [--warn]
    python -m starloom reports <warehouse>
    python -m starloom sample  <input> <output> [--seed N]
    python -m starloom load    <warehouse> <input> <batch_folder> <batch_id>
    python -m starloom stream  <input> <sales_files> <state_folder> [--grain day]

Also usable as a spark-submit application file.
"""

from __future__ import annotations

import argparse

from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="turn five raw tables into sixteen warehouse tables")
    b.add_argument("input")
    b.add_argument("output")
    b.add_argument("--shuffle-partitions", type=int, default=None)
    b.add_argument("--warn", action="store_true", help="carry on when a key check fails")
    b.add_argument("--files", type=int, default=None, help="files per output table")
    r = sub.add_parser("reports", help="answer the six unit-sales reports")
    r.add_argument("warehouse")
    s = sub.add_parser("sample", help="write a key-consistent sample of the raw tables")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--seed", type=int, default=0)
    ld = sub.add_parser("load", help="apply a later batch of sales files to a built warehouse")
    ld.add_argument("warehouse")
    ld.add_argument("input", help="folder with the raw dimension tables")
    ld.add_argument("batch", help="folder of Parquet sales lines")
    ld.add_argument("batch_id")
    st = sub.add_parser("stream", help="process arriving sales files, then stop")
    st.add_argument("input", help="folder with the raw dimension tables")
    st.add_argument("sales", help="folder or glob of arriving Parquet sales files")
    st.add_argument("state", help="folder for the maintained tables and the checkpoint")
    st.add_argument("--grain", choices=("month", "day"), default="month")
    st.add_argument("--files-per-partition", type=int, default=1)
    args = parser.parse_args(argv)

    spark = build_session(f"starloom-{args.command}")
    if args.command == "build":
        from .plans.build import build_warehouse
        build_warehouse(spark, args.input, args.output, args.shuffle_partitions,
                        "warn" if args.warn else "raise", files=args.files).show(truncate=False)
    elif args.command == "reports":
        from .plans.reports import business_reports
        business_reports(spark, args.warehouse).show(200, truncate=False)
    elif args.command == "sample":
        from .plans.sample import sample_dataset
        sample_dataset(spark, args.input, args.output, args.seed).show(truncate=False)
    else:
        from .sources.parquet import read_raw, validate_schema
        from .sources.schemas import RAW_SCHEMAS
        from .spec import RETAIL
        dims = read_raw(spark, args.input,
                        [t for t in RETAIL.raw_tables if t != RETAIL.fact_table])
        if args.command == "load":
            from .plans.incremental import apply_sales_batch
            batch = spark.read.parquet(args.batch)
            validate_schema(batch, RAW_SCHEMAS[RETAIL.fact_table], RETAIL.fact_table)
            apply_sales_batch(spark, args.warehouse, dims, batch,
                              args.batch_id).show(truncate=False)
        else:
            from .streaming.sales import SalesStream
            SalesStream(spark, dims, args.state, grain=args.grain,
                        files_per_partition=args.files_per_partition).run_available(args.sales)


if __name__ == "__main__":
    main()
