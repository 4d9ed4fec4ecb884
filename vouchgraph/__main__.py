"""Command line: ``python -m vouchgraph JOB DATA_FOLDER [--out FOLDER] [--master URL]``."""

from __future__ import annotations

import argparse

from vouchgraph.plans.catalog import JOBS
from vouchgraph.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vouchgraph", description="Run one vouchgraph job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("path", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: as spark-submit sets it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
