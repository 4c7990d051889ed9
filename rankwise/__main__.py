"""Run a report from the command line and write its result.

    python -m rankwise list
    python -m rankwise run salary_rankings /data/tables /out/salary_rankings [--format parquet]

The session comes from ``spark-submit``/the environment when present; otherwise a local
one is built with the recommended settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rankwise.plans import (approx, changes, closing, corrections, dated, export, modeling, pay, publish, sales,
                            staff, star, teams)
from rankwise.session import build_session
from rankwise.streaming import sales_stream, staff_stream

MODULES = (staff, pay, sales, teams, dated, corrections, closing, changes, approx, modeling, publish, export, star,
           sales_stream, staff_stream)
# Jobs whose function name differs from the report name.
RENAMED = {"load_employees": staff.load_employees_job,
           "load_sale_records": sales.load_sale_records_job,
           "load_employee_changes": changes.load_employee_changes_job}


def describe(fn) -> str:
    """First docstring line of the job, or of the DataFrame transform it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        module = inspect.getmodule(fn)
        transform = getattr(module, f"{fn.__name__.removesuffix('_job')}_of", None)
        doc = inspect.getdoc(transform) if transform else ""
    return (doc or "").split("\n")[0]


def reports() -> dict:
    """Every job of (spark, data_dir) in the report modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found.update(RENAMED)
    return {k: v for k, v in sorted(found.items()) if not k.endswith("_job")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rankwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report")
    run.add_argument("data_dir", help="folder holding employees, sale_records and employee_changes")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name:40s} {describe(fn)}")
        return
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see `python -m rankwise list`")
    spark = SparkSession.getActiveSession() or build_session()
    result = available[args.report](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
