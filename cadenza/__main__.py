"""Run one report from the command line.

    python -m cadenza sales_by_customer /data/music --show 20
    python -m cadenza genre_sales_in_year /data/music --param year=2011 --out /data/reports/genre_2011
    python -m cadenza --list

``--out`` writes the result as Parquet (replacing that folder); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cadenza import jobs


def available() -> dict:
    """Job functions of ``cadenza.jobs``: public functions taking (spark, root, ...)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def _parse_param(text: str) -> tuple[str, object]:
    key, _, raw = text.partition("=")
    for cast in (int, float):
        try:
            return key, cast(raw)
        except ValueError:
            pass
    return key, raw


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadenza", description="Run one cadenza report.")
    parser.add_argument("job", nargs="?", help="report name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the star's tables")
    parser.add_argument("--param", action="append", default=[], help="report parameter as name=value")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    reports = available()
    if args.list or not args.job:
        for name, fn in sorted(reports.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}{'  ' + doc[0] if doc else ''}")
        return 0
    if args.job not in reports or not args.root:
        parser.error(f"unknown report {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"cadenza-{args.job}").getOrCreate()
    result = reports[args.job](spark, args.root, **dict(_parse_param(p) for p in args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
