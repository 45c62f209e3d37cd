"""Run one job from the command line.

    python -m webmart <job> <data_dir> [--output PATH] [--rows N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from webmart import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
        and fn.__annotations__.get("return") == "DataFrame"
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m webmart", description="Run one webmart job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"webmart-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
