"""Command line: run one job or query over a folder of raw inputs.

    python -m basketry full_rebuild /data/raw
    python -m basketry full_rebuild /data/raw --set min_support=0.01 --set cluster_files=400
    python -m basketry department_totals /data/raw --show 20
    python -m basketry list

The Spark session comes from the environment (``spark-submit`` settings or a
local session); ``spark.checkpoint.dir`` names the shared folder for stored
tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from basketry.plans import queries, stages


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="job or query name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the raw <name>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="parameter of a stage job or of full_rebuild; may be repeated")
    args = parser.parse_args(argv)
    if args.name == "list":
        print("\n".join(available()))
        return 0
    if args.name not in available() or not args.root:
        parser.error("give a name from 'list' and the raw input folder")
    is_job = args.name == "full_rebuild" or args.name in stages.STAGE_BY_NAME
    if args.set and not is_job:
        parser.error(f"{args.name} takes no parameters; stage jobs and full_rebuild do")
    try:
        params = stages.Params.parse(args.set)
    except ValueError as problem:
        parser.error(str(problem))
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"basketry-{args.name}").getOrCreate()
    if is_job:
        ctx = stages.Context(spark, args.root, params=params)
        result = stages.full_rebuild(ctx) if args.name == "full_rebuild" else stages.run_stage(ctx, args.name)
    else:
        result = getattr(queries, args.name)(spark, args.root)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
