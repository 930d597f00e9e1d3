"""Run one job over a folder of landing tables and print its result.

    python -m shardprofile people_profile_report /data/landing
    python -m shardprofile csv_directory_profile /data/landing --rows 50
    python -m shardprofile profile-csv-folder /data/people

Results print untruncated.  A result made only of a ``report`` column (and
its keys) prints each report as plain lines of text.
"""

from __future__ import annotations

import argparse
import sys
import time

from shardprofile.plans import (
    approx, column_relations, csv_jobs, data_dictionary, datasets, deliveries, drift, incremental, landing, landing_run, names,
    people, streams,
)

CSV_FOLDER = "profile-csv-folder"
MODULES = (
    people, csv_jobs, datasets, landing, incremental, approx, streams, column_relations, data_dictionary, deliveries, drift,
    landing_run, names,
)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def print_result(df, rows: int) -> None:
    """Print ``df`` untruncated; reports print as their own lines, all of them."""
    if "report" in df.columns:
        for row in df.toLocalIterator():
            keys = [f"{k}={row[k]}" for k in df.columns if k != "report"]
            if keys:
                print(" ".join(keys))
            print(row["report"])
            print()
        return
    df.show(rows, truncate=False)


def profile_csv_folder(spark, path: str) -> None:
    """Print the profile of a folder of CSV files, the time it took and the number of records."""
    began = time.monotonic()
    result = csv_jobs.csv_folder_profile(spark, path)
    result.drop("record_count").show(truncate=False)
    print(f"Elapsed: {round(1000 * (time.monotonic() - began))} ms")
    print(f"Records: {result.select('record_count').first()[0]}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shardprofile", description=__doc__.splitlines()[0])
    parser.add_argument("job", help=f"job name, for example people_profile_report, or {CSV_FOLDER}")
    parser.add_argument("folder", help=f"folder holding the landing tables, or the CSV files for {CSV_FOLDER}")
    parser.add_argument("--rows", type=int, default=20, help="rows to print of a result that is no report")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shardprofile {args.job}").getOrCreate()
    if args.job == CSV_FOLDER:
        profile_csv_folder(spark, args.folder)
    else:
        print_result(find_job(args.job)(spark, args.folder), args.rows)


if __name__ == "__main__":
    main(sys.argv[1:])
