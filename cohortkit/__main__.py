"""Run one named job and write its result as a Parquet table.

    python -m cohortkit infection_cohort --input /data/mimic --output /data/out/sab_cohort
    python -m cohortkit --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortkit import jobs
from cohortkit.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and name not in ("open_cohort", "write_table"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortkit", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--input", help="folder holding the ten tables as <name>.parquet")
    parser.add_argument("--output", help="new folder for the result table")
    parser.add_argument("--partitions", type=int, default=None,
                        help="number of output files (default: as computed)")
    parser.add_argument("--master", default=None, help="Spark master, when not submitted")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.input or not args.output:
        parser.error("give a job name from --list, --input and --output")
    spark = build_session(f"cohortkit-{args.job}", master=args.master)
    df = getattr(jobs, args.job)(spark, args.input)
    jobs.write_table(df, args.output, args.partitions)
    return 0


if __name__ == "__main__":
    sys.exit(main())
