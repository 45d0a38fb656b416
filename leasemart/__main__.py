"""Command line: rebuild every reporting table for one tenant and run time.

    python -m leasemart ROOT OUT_ROOT HISTORY_PATH [--as-of ISO] [--zone IANA]

ROOT holds the raw tables (one Parquet folder or file per table), OUT_ROOT
receives a new run folder with every reporting table, and HISTORY_PATH is the
inventory history the run day's snapshot is merged into. The run instant
defaults to now (UTC); pass --as-of to rebuild a past run exactly.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from leasemart.context import RunContext
from leasemart.plans.refresh import refresh_tenant


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="leasemart", description=__doc__.splitlines()[0])
    ap.add_argument("root")
    ap.add_argument("out_root")
    ap.add_argument("history_path")
    ap.add_argument("--as-of", help="run instant, ISO 8601 (default: now, UTC)")
    ap.add_argument("--zone", default="America/Chicago",
                    help="tenant time zone for properties without one")
    args = ap.parse_args(argv)
    as_of = (dt.datetime.fromisoformat(args.as_of) if args.as_of
             else dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    spark = SparkSession.builder.appName("leasemart-refresh").getOrCreate()
    ctx = RunContext(as_of=as_of, tenant_zone=args.zone)
    summary = refresh_tenant(spark, args.root, args.out_root, args.history_path, ctx)
    for r in summary.collect():
        print(f"{r.table_name}\t{r.row_count}\t{r.path}")


if __name__ == "__main__":
    main()
