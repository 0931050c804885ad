"""Run one job from the command line and write its result.

    python -m georisk list
    python -m georisk run JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--master local[8]]

DATA_DIR holds the input tables (crime_records.parquet, location_pings.parquet, ...).
The result is written to OUTPUT, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m georisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from georisk.plans.catalog import JOBS
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m georisk list'")
    from georisk.session import build_session
    spark = build_session(args.master, app_name=f"georisk-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.format == "csv":
        # CSV holds no arrays or structs; write them as JSON text.
        result = result.select(*[F.to_json(c.name).alias(c.name)
                                 if c.dataType.typeName() in ("array", "struct", "map") else F.col(c.name)
                                 for c in result.schema.fields])
        result.write.option("header", True).csv(args.output)
    else:
        getattr(result.write, args.format)(args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
