"""Command line: run one job over a folder of exports.

    python -m tidyload <job> <source_dir> [--show N]
    python -m tidyload daily <source_dir> --home <folder> [--run-id ID]
    spark-submit --py-files tidyload.zip tidyload/__main__.py daily /data/exports/2024-11-19

``<job>`` is any function of ``tidyload.plans.jobs``, ``reports``, ``consistency``,
``backfill`` or ``imputation`` taking ``(spark, source_dir)``; ``daily`` is the scheduled job
(stage, transform, load). The session comes from the environment (``spark-submit`` settings
or ``spark-defaults.conf``); ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidyload.plans import backfill, consistency, imputation, jobs, reports
from tidyload.session import RECOMMENDED_CONF

ALIASES = {"daily": "run_daily_etl", "backfill": "backfill_orders"}


def find_job(name: str):
    name = ALIASES.get(name, name)
    for module in (jobs, reports, consistency, backfill, imputation):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidyload", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--home", help="daily only: folder of the standing warehouse, registry and staging")
    parser.add_argument("--run-id", help="daily only: name of the run; give it again to continue a stopped run")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    job, options = find_job(args.job), {k: v for k, v in (("home", args.home), ("run_id", args.run_id)) if v}
    if options and job is not jobs.run_daily_etl:
        parser.error("--home and --run-id belong to the daily job")
    builder = SparkSession.builder.appName(f"tidyload-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = job(spark, args.source_dir, **options)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
