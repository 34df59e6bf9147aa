"""Run one job from the command line.

    python -m starledger region_profit_report /data/sales
    python -m starledger sales_enriched /data/sales --output /data/extracts/wide --master local[8]
    python -m starledger --list

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing the target).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starledger import jobs
from starledger.session import build_session


def available_jobs() -> dict[str, object]:
    """Public functions of ``starledger.jobs`` that take (spark, base)."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starledger", description="Run one starledger job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. region_profit_report")
    parser.add_argument("base", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.base:
        parser.error(f"unknown job {args.job!r} or missing base folder; see --list")
    spark = build_session(args.master, f"starledger-{args.job}")
    result = known[args.job](spark, args.base)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
