"""Run one job from the command line and print or save its result.

    python -m railyard JOB DATA_DIR [--out PATH] [--master local[8]]

JOB is a job function name from railyard.plans (for example
station_analysis_build); DATA_DIR holds the raw Parquet tables.  With --out
the result is written as Parquet there, otherwise the first rows are shown."""

from __future__ import annotations

import argparse

from railyard.plans import accounts, quality, rail, serving, streams
from railyard.session import build_session

MODULES = (rail, serving, accounts, quality, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="railyard")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
