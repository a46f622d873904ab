"""Run one job from the command line.

    python -m tunelens JOB DATA_DIR [--out PATH] [--master MASTER] [--show N]

DATA_DIR holds the tables as <name>.parquet.  The result is written as Parquet
to --out when given (the path must not exist), otherwise its first rows are
printed.  ``python -m tunelens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from tunelens.plans.catalog import jobs
from tunelens.session import build_session, size_shuffles


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tunelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(table))}) and a data folder")
    spark = build_session(master=args.master)
    size_shuffles(spark, [args.data_dir])
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
