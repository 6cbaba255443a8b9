"""Run one job from the command line.

    python -m lessonscope plans.milestones:milestone_report /data/lessons
    python -m lessonscope plans.departments:department_report_lookup /data/lessons --out report.csv

The job is named as ``<module under lessonscope>:<function>``; it takes the
session and the dataset root.  The result is shown, published as CSV with
``--out`` (a report as one file, a table as a folder of part files), or its
physical plan printed with ``--explain``.  Steps that a job stores on its way
run before its plan is known.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import os

from lessonscope.operators.joins import measured
from lessonscope.session import build_session
from lessonscope.sources.csv import write_csv, write_single_csv

# Largest result, in rows, that one task writes as a single file.
ONE_FILE_ROWS = 100_000


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job, show or publish its result."""
    parser = argparse.ArgumentParser(prog="python -m lessonscope")
    parser.add_argument("job", help="module:function, e.g. plans.milestones:milestone_report")
    parser.add_argument("root", help="folder holding the dataset's <table>.parquet files")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--out", help="publish the result under this name, as one CSV file or, "
                             f"above {ONE_FILE_ROWS} rows, a folder of part files")
    parser.add_argument("--explain", action="store_true",
                        help="print the result's physical plan instead of its rows")
    args = parser.parse_args(argv)
    handler = logging.StreamHandler()
    handler.setFormatter(logging.Formatter("%(name)s: %(message)s"))
    logging.getLogger("lessonscope").addHandler(handler)
    logging.getLogger("lessonscope").setLevel(logging.INFO)

    module_name, function_name = args.job.split(":")
    job = getattr(importlib.import_module(f"lessonscope.{module_name}"), function_name)
    spark = build_session(master=args.master)
    result = job(spark, args.root)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        folder, name = os.path.split(os.path.abspath(args.out))
        stored, fits = measured(result, ONE_FILE_ROWS)
        if fits:
            write_single_csv(stored, folder, name)
        else:
            write_csv(stored, args.out, keep_null=True, mode="errorifexists")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
