"""Run one job from the command line.

    python -m tagpulse <job> <tables-folder> [--out PATH] [--master local[8]] [--show N]

The job is looked up by name among the plan modules (``hashtag_counter_run``,
``team_ranking_run``, ...). With ``--out`` the result is written there as Parquet;
otherwise its row count and first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tagpulse.plans import feed_jobs, hashtag_jobs, insight_jobs, landing_jobs, snapshot_jobs, stream_jobs, team_jobs, text_jobs
from tagpulse.session import build_session

PLAN_MODULES = (hashtag_jobs, snapshot_jobs, team_jobs, text_jobs, feed_jobs, landing_jobs, stream_jobs, insight_jobs)


def find_job(name: str):
    """The public job function called ``name`` in one of the plan modules, or None."""
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            return job
    return None


def job_names() -> list[str]:
    return sorted(
        name for module in PLAN_MODULES for name, fn in vars(module).items()
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tagpulse", description="Run one tagpulse job.")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or args.tables is None:
        parser.error(f"unknown job {args.job!r} or missing tables folder (try 'list')")
    spark = build_session(args.master, f"tagpulse-{args.job}")
    try:
        result = job(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            print(f"wrote {args.out}")
        else:
            print(f"{result.count()} rows")
            result.show(args.show, truncate=80)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
