"""Command line: run a whole job on a folder of till export files.

    python -m tillsight report  <input folder> <output prefix> [--drop-headers]
    python -m tillsight export  <input folder> <output prefix> [--drop-headers]
    python -m tillsight first-field <input folder> <output prefix>

``report`` writes per-day line counts and item lists and prints the item
rankings; ``export`` writes the four export outputs; ``first-field`` counts
lines per first field.  The session comes from ``spark-submit`` or, when
run directly, a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillsight.plans import jobs
from tillsight.session import local_session

JOBS = {
    "report": jobs.sales_report,
    "export": jobs.sales_export,
    "first-field": jobs.first_field_daily_counts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_prefix")
    parser.add_argument("--drop-headers", action="store_true",
                        help="leave header lines out instead of counting them as data")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or local_session()
    options = {"drop_headers": True} if args.drop_headers and args.job != "first-field" else {}
    result = JOBS[args.job](spark, args.input_folder, args.output_prefix, **options)
    result.show(40, truncate=False)


if __name__ == "__main__":
    main()
