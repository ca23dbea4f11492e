"""Command line: ``python -m adlens <command> ...``.

Commands:

* ``region-report TABLES_DIR``        print the province and city report, one line per group
* ``etl LINES OUT``                   convert raw log text files to the typed log (Snappy Parquet);
                                      with ``--parquet``, LINES is a table of lines instead
* ``app-dict FILES OUT``              parse app dictionary text files into one name per app id (Parquet)
* ``run JOB TABLES_DIR OUT``          run any named job and write its rows as Parquet to OUT
* ``jobs``                            list the named jobs
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens.plans import jobs as named
from adlens.sources.dictionaries import parse_app_dict
from adlens.sources.landing import load_folder
from adlens.sources.log_text import typed_log, write_typed_log
from adlens.sources.raw_text import log_lines, numbered_lines


def _jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(named, inspect.isfunction)
            if f.__module__ == named.__name__ and not n.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="adlens")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("region-report")
    r.add_argument("tables_dir")
    e = sub.add_parser("etl")
    e.add_argument("lines")
    e.add_argument("out")
    e.add_argument("--parquet", action="store_true")
    land = sub.add_parser("land")
    land.add_argument("folder")
    land.add_argument("store")
    a = sub.add_parser("app-dict")
    a.add_argument("files")
    a.add_argument("out")
    j = sub.add_parser("run")
    j.add_argument("job")
    j.add_argument("tables_dir")
    j.add_argument("out")
    sub.add_parser("jobs")
    args = p.parse_args(argv)

    if args.cmd == "jobs":
        for name in sorted(_jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"adlens-{args.cmd}").getOrCreate()
    if args.cmd == "region-report":
        for row in named.report_region_lines(spark, args.tables_dir).toLocalIterator():
            print(row.line)
    elif args.cmd == "etl":
        lines = spark.read.parquet(args.lines) if args.parquet else log_lines(spark, args.lines)
        write_typed_log(typed_log(lines), args.out)
    elif args.cmd == "land":
        load_folder(spark, args.folder, args.store)
    elif args.cmd == "app-dict":
        parse_app_dict(numbered_lines(spark, args.files)).write.parquet(args.out)
    elif args.cmd == "run":
        _jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
