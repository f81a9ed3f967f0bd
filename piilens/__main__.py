"""Run a ready-made job on a folder of parquet tables and print or save its result.

    python -m piilens pii_profile /path/to/folder
    python -m piilens detect_email /path/to/folder --out /path/to/output
"""

from __future__ import annotations

import argparse
import inspect


def available_jobs() -> dict:
    from piilens import jobs, streaming
    from piilens.plans import batches

    found = {}
    for module in (jobs, batches, streaming):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and not name.startswith("mount_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="piilens", description="Find personal data in parquet tables.")
    parser.add_argument("job", help="job name, or 'list' to show them")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as parquet to this path instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.job == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in found or not args.folder:
        parser.error("give a job from 'list' and a folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"piilens-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
