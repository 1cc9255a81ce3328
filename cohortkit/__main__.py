"""Run one named job from the command line.

    python -m cohortkit JOB DATA_DIR [--out FOLDER] [--format parquet|csv] [--show N]
    python -m cohortkit run_studies DATA_DIR --studies FILE
    python -m cohortkit --list

DATA_DIR holds the input tables as ``<table>.parquet``. Without ``--out`` the
first rows are printed; ``--out`` must name a folder that does not exist yet.
FILE holds study definitions as JSON, see ``cohortkit.spec.read_studies``.
Session settings (master, checkpoint folder and so
on) come from the usual ``spark-submit`` / ``--conf`` mechanisms; a local run
without ``spark.checkpoint.dir`` gets a temporary checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from cohortkit import jobs
from cohortkit.session import RECOMMENDED_CONF
from cohortkit.sources.sinks import export_csv
from cohortkit.spec import read_studies


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--studies", type=Path)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    if args.studies and args.job != "run_studies":
        parser.error("--studies goes with the job run_studies")
    options = {"studies": read_studies(args.studies.read_text(encoding="utf-8"))} if args.studies else {}
    builder = SparkSession.builder.appName(f"cohortkit {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.out and args.format == "csv":
        export_csv(result, args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
