"""Run one job from the command line.

    python -m tagtide <job> <data_folder> [--output PATH] [--show N]

``job`` is the name of any job in ``tagtide.plans`` (for example
``daily_view_delta`` or ``daily_refresh``).  The result is written as Parquet
to ``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from tagtide.session import build_session

PLAN_MODULES = ["trends", "contributors", "questions", "ingest", "daily", "topics"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tagtide.plans.{module}")
        job = getattr(mod, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def list_jobs() -> list[str]:
    names = []
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tagtide.plans.{module}")
        names += [n[:-4] for n in dir(mod) if n.endswith("_job")]
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master for local runs, such as local[8]")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(list_jobs()))
        return 0
    if not args.root:
        parser.error("the data folder is required")
    job = find_job(args.job)
    spark = build_session(master=args.master)
    result = job(spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
