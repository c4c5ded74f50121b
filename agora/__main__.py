"""Run one named job over a forum folder.

    python -m agora most_liked /data/forum --out /data/reports/most_liked
    python -m agora question_page /data/forum --set ids=[7,12]
    spark-submit --py-files agora.zip agora/__main__.py integrity_report /data/forum

Without ``--out`` the first rows are shown. Job names are the functions of
``agora.plans.jobs``, ``agora.plans.writes`` and the streaming modules that
take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import DataFrame

from agora.plans import jobs, writes
from agora.session import build_session
from agora.streaming import attention, changes, hourly, likes

MODULES = (jobs, writes, changes, likes, hourly, attention)


def _takes_a_folder(job) -> bool:
    """Whether ``job`` is called as job(spark, root) -> DataFrame, any further parameters having defaults."""
    signature = inspect.signature(job)
    params = list(signature.parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "root"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:])
            and signature.return_annotation in ("DataFrame", DataFrame))


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and _takes_a_folder(job):
            return job
    return None


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, value in vars(module).items():
            if inspect.isfunction(value) and value.__module__ == module.__name__ and find_job(name):
                names.add(name)
    return sorted(names)


def parameter(text: str) -> tuple[str, object]:
    """The name and value of ``NAME=VALUE``."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="agora", description="Run a forum job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list' to print the names")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for each forum table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; VALUE is JSON, or taken as text if it isn't")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    given = dict(parameter(text) for text in args.set)
    unknown = given.keys() - list(inspect.signature(job).parameters)[2:]
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.folder, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
