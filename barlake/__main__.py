"""Run one job over a folder of tables and show or save its result.

    python -m barlake <job> <data_dir> [--work FOLDER] [--out PATH] [--rows N]

``<job>`` is any function of ``barlake.jobs`` (``python -m barlake --list`` lists them).
With ``--out`` the result is written as Parquet; otherwise its first rows are printed. Jobs that
keep a table (``fetch_missing``, ``bulk_load``, ``split_reload``, ``publish_bars``) keep it in the
``--work`` folder, and the next run goes on from there. The exit status of ``stage_verification`` and
``fetch_missing`` is the verdict on the stage: 0 passed, 1 warning, 2 failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from barlake import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and name != "fetch_run" and fn.__module__ == jobs.__name__
    )


def main() -> int:
    parser = argparse.ArgumentParser(prog="python -m barlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--work")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    job, options = getattr(jobs, args.job), {}
    if args.work:
        if "work" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no table")
        options["work"] = args.work.rstrip("/")
    exit_code = 0
    if args.job == "fetch_missing":
        run = jobs.fetch_run(spark, args.data_dir, **options)
        result, exit_code = run.report, run.exit_code
    else:
        result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "stage_verification":
        exit_code = result.where("exit_code is not null").first()["exit_code"]
    return exit_code


if __name__ == "__main__":
    sys.exit(main())
