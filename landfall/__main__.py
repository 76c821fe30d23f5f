"""``python -m landfall DATA WAREHOUSE``: load files, build the activity table and check it.

By default all files are loaded. ``--file PATH`` loads one file and keeps activity up to date. ``--date DAY``
is the daily schedule: it loads the files of that day and runs every check, also when none has landed.

Prints one line per failed check and exits with 1 if there is any, also when a finished day is run again, so a
schedule stops there. The tables stay written.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from landfall.plans import jobs
from landfall.plans.warehouse import Warehouse
from landfall.sources.csv_folder import read_catalog


def main(arguments: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="landfall", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data", help="folder of the landing tables, or of CSV files with --catalog")
    parser.add_argument("warehouse", help="folder for the tables to write")
    parser.add_argument("--catalog", metavar="CSV", help="product list; the data are then CSV files")
    chosen = parser.add_mutually_exclusive_group()
    chosen.add_argument("--file", metavar="PATH", help="load only this file, by its path in the data")
    chosen.add_argument("--date", metavar="DAY", help="run the schedule for this day, yyyy-MM-dd")
    options = parser.parse_args(arguments)

    spark = SparkSession.builder.getOrCreate()
    wh = Warehouse(spark, options.warehouse)
    if options.catalog:
        landing = jobs.csv_landing(spark, options.data, options.file)
        landing = replace(landing, product_catalog=read_catalog(spark, options.catalog))
    else:
        landing = jobs.landing_tables(spark, options.data)
    if options.file:
        report = jobs.load_file(wh, landing, options.file)
        known = report.loaded + report.unchanged
        print(f"{'loaded' if report.loaded else 'unchanged' if known else 'refused or not found'}: {options.file}")
        return 0 if known else 1
    if options.date:
        failures = jobs.daily_run(spark, wh, landing, options.date)
    else:
        jobs.full_load(wh, landing)
        _, failures = jobs.build_and_check(spark, wh, landing)
    for row in failures:
        print(f"FAIL: {row.check_name} {row.subject}: {row.observed}")
    return 1 if failures else 0


if __name__ == "__main__":
    sys.exit(main())
