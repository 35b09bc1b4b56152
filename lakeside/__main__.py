"""Run one job over a folder of Parquet tables.

    python -m lakeside JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first ``N`` rows are printed; with it the result is written as Parquet
to a new folder. ``python -m lakeside --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from lakeside.plans import cardinality, cells, marker_text, ratings, retail, spend, traffic
from lakeside.session import build_session


def jobs() -> dict[str, object]:
    """Every public function of the plans modules taking ``(spark, tables_dir, ...)``."""
    found = {}
    for module in (traffic, ratings, retail, cardinality, cells, marker_text, spend):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m lakeside", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; by default the one the job is submitted to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
