"""Command line: ``python -m starmart JOB TABLES_DIR [--show N] [--out PATH]``.

Runs one job of :mod:`starmart.catalog` over the raw tables in ``TABLES_DIR`` and prints its first
rows, or writes the whole result as Parquet to ``--out``. ``python -m starmart list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import catalog


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding NAME.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error("unknown job or missing tables_dir; try 'list'")
    from starmart.session import build_session

    spark = build_session(master=args.master)
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
