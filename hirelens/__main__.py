"""Command line: run one report, or the whole pipeline, with spark-submit or python -m.

    python -m hirelens report recruiter_performance /data/hiring/feeds --out /data/out/perf
    python -m hirelens pipeline /data/hiring/feeds /data/hiring/work
    python -m hirelens list
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from hirelens.operators import funnel
from hirelens.plans import jobs, queries
from hirelens.sources.sinks import CatalogTarget, write_parquet


def _reports() -> dict:
    skip = {"Tables", "new_run_dir", "CatalogTarget"}
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    rep = sub.add_parser("report", help="run one report over a folder of raw feeds")
    rep.add_argument("name")
    rep.add_argument("source_dir")
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")
    pipe = sub.add_parser("pipeline", help="ingest, clean, load the catalog and write the reports")
    pipe.add_argument("source_dir")
    pipe.add_argument("work_dir")
    pipe.add_argument("--fmt", default="parquet", choices=["parquet", "csv"])
    pipe.add_argument("--database", default="hiring")
    args = parser.parse_args(argv)

    reports = _reports()
    if args.command == "list":
        for name in sorted(reports):
            print(name)
        return

    spark = SparkSession.builder.appName(f"hirelens-{args.command}").getOrCreate()
    if args.command == "report":
        df = reports[args.name](spark, args.source_dir)
        if args.name in funnel.REPORT_ORDER:
            df = df.orderBy(*funnel.report_order(args.name))
        if args.out:
            write_parquet(df, args.out)
        else:
            print(*df.columns, sep="\t")
            for row in df.toLocalIterator():
                print(*row, sep="\t")
        return

    raw_dir = os.path.join(args.work_dir, "raw")
    clean_dir = os.path.join(args.work_dir, "clean")
    jobs.ingest_raw_tables(spark, args.source_dir, raw_dir, fmt=args.fmt).show()
    jobs.clean_hiring_tables(spark, raw_dir, clean_dir).show()
    target = CatalogTarget(args.database, os.path.join(args.work_dir, "warehouse"))
    jobs.replace_warehouse_tables(spark, clean_dir, target).show()
    jobs.hiring_report_batch(spark, clean_dir, os.path.join(args.work_dir, "reports")).show()


if __name__ == "__main__":
    main()
