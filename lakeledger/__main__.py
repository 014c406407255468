"""Command line: run one job over a folder of landed tables.

    python -m lakeledger JOB FOLDER [--store PATH] [--format FORMAT] [--schemas PREFIX] [--load-date DATE] [--out PATH] [--show N]

With ``--store`` tables are kept in that folder, where later runs find them, and with ``--schemas`` refreshed ones get SQL names. With ``--out`` the result is written as Parquet to PATH (replacing it);
otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lakeledger import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and set(inspect.signature(fn).parameters) <= {"spark", "folder", "load_date"}
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="lakeledger", description="Run one lakeledger job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the landed tables and the manifest")
    parser.add_argument("--store", help="folder of the table store that outlives the run")
    parser.add_argument("--format", help="file format of the store's tables, such as parquet (default) or orc")
    parser.add_argument("--schemas", metavar="PREFIX", help="publish refreshed tables as PREFIX_<layer>.<table> in the session's catalog")
    parser.add_argument("--load-date", help="load date, yyyy-MM-dd, for jobs that read one date's CSV drops; today by default")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeledger-{args.job}").getOrCreate()
    if args.store:
        spark.conf.set(jobs.STORE_SETTING, args.store)
    if args.format:
        spark.conf.set(jobs.FORMAT_SETTING, args.format)
    if args.schemas is not None:
        spark.conf.set(jobs.SCHEMAS_SETTING, args.schemas)
    dated = {"load_date": args.load_date} if args.load_date else {}
    result = known[args.job](spark, args.folder, **dated)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
