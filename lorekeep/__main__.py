"""Run one catalog job from the command line.

    python -m lorekeep JOB FOLDER [--out PATH] [--show N] [--state PATH]

JOB is a job name such as ``timeline`` or ``ingest_catalog_files`` (``--list``
prints them all); FOLDER holds the tables, one Parquet file or folder each.
With ``--out`` the result is written there as Parquet, otherwise its first
rows are shown.  The session comes from ``spark-submit`` settings when run on
a cluster, or is a local one.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from lorekeep.plans import catalog_upkeep, jobs, queries
from lorekeep.session import DEFAULT_CONF, local_session
from lorekeep.streaming import jobs as stream_jobs

_MODULES = (queries, jobs, catalog_upkeep, stream_jobs)


def job_names() -> list[str]:
    names = set()
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"] and params[2:] in ([], ["state"]):
                    names.add(name)
    return sorted(names)


def find_job(name: str):
    for module in _MODULES:
        if name in job_names() and hasattr(module, name):
            return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}; use --list")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lorekeep", description="Run one catalog job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--state", help="folder in which a streaming job goes on where it stopped")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.folder:
        parser.error("JOB and FOLDER are required")
    if os.environ.get("SPARK_ENV_LOADED"):
        # Started by spark-submit: the master and resources come from its settings.
        spark = SparkSession.builder.appName("lorekeep").getOrCreate()
        for key, value in DEFAULT_CONF.items():
            if key.startswith("spark.sql."):
                spark.conf.set(key, value)
    else:
        spark = local_session()
    state = {"state": args.state} if args.state else {}
    result = find_job(args.job)(spark, args.folder, **state)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main(sys.argv[1:])
