"""Run one job from the command line.

    python -m salesstar <job> <base_dir> [--show N] [--output PATH] [--master URL]

``<job>`` is any job of :mod:`salesstar.plans.jobs` or
:mod:`salesstar.streaming.jobs`; ``<base_dir>`` holds the tables as
``<name>.parquet``.  The result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from salesstar.plans import jobs
from salesstar.session import build_session
from salesstar.streaming import jobs as stream_jobs


def find_job(name: str):
    """The job function of that name: defined in a jobs module, taking ``(spark, base_dir)``."""
    for module in (jobs, stream_jobs):
        job = getattr(module, name, None)
        if (inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
                and list(inspect.signature(job).parameters)[:2] == ["spark", "base_dir"]):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m salesstar", description="Run one retail analytics job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("WARN")
    result = job(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
