"""Run one named query from the command line.

    python -m agora monthly_revenue /data/marketplace            # print rows
    python -m agora top_categories /data/marketplace --csv /out  # publish as CSV
    python -m agora report_files /data/marketplace --to /reports # all ten reports, a CSV file each

The folder holds the tables as ``<table>.parquet``.  ``--csv`` writes the
result as a new published version under the destination.  ``--to`` names the folder
that a job writes its own output to; without it that is a new one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from agora import catalog
from agora.jobs.export import export_csv
from agora.session import build_session


def main() -> None:
    names = sorted(
        n for n, v in vars(catalog).items() if callable(v) and (getattr(v, "__wrapped__", None) or n == "seed_orders")
    )
    parser = argparse.ArgumentParser(prog="python -m agora", description="Run one marketplace query.")
    parser.add_argument("query", choices=names)
    parser.add_argument("folder", help="folder holding <table>.parquet for the eight tables")
    parser.add_argument("--csv", metavar="DEST", help="publish the result as CSV under DEST")
    parser.add_argument("--to", metavar="DEST", help="folder for the output of a job that writes, such as report_files")
    parser.add_argument("--one-file", action="store_true", help="write the CSV as one file, for small results")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args()
    query = getattr(catalog, args.query)
    if args.to and not hasattr(query, "writes_to"):
        parser.error(f"{args.query} writes no output of its own; use --csv to save its rows")
    spark = build_session("agora-" + args.query)
    result = query.writes_to(spark, args.folder, args.to) if args.to else query(spark, args.folder)
    if args.csv:
        export_csv(spark, args.query, result, args.csv, args.one_file).show(args.rows, truncate=False)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
