"""Run a metric job from the command line.

Examples::

    python -m playerpulse daily --tables /data/logs --run-date 2024-01-21 --target /data/stats
    python -m playerpulse dau --tables /data/logs --run-date 2024-01-21 --target /data/stats/dau
    python -m playerpulse backfill --metric wau --tables /data/logs --target /data/stats/wau
    python -m playerpulse requested --tables /data/logs --target /data/stats --max-steps 10
    python -m playerpulse daily --logins-table games.log_login --registrations-table games.log_register \\
        --run-date 2024-01-21 --target /data/stats
    python -m playerpulse rollup --tables /data/logs --target /data/rollup --first 2024-01-18 --last 2024-01-20

``--tables`` is a folder holding ``log_login.parquet``, ``log_register.parquet``
and, for backfills, ``run_requests.parquet``; a job whose logs are named in
the catalog does without it. ``daily`` shows each metric's source count and
first rows before it writes them.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from playerpulse.jobs import backfill_jobs, catalog_jobs, incremental, metric_jobs, table_jobs
from playerpulse.plans.metrics import METRIC_NAMES
from playerpulse.plans.rollup import ROLLUP_SCHEMA
from playerpulse.session import run_folder
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playerpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=[*METRIC_NAMES, "daily", "backfill", "requested", "rollup"])
    parser.add_argument("--tables", help="folder of <table>.parquet logs")
    parser.add_argument("--target", help="output table folder (a folder of tables for daily/requested)")
    parser.add_argument("--run-date", help="run date, YYYY-MM-DD; the metrics report on the days before it")
    parser.add_argument("--metric", choices=METRIC_NAMES, help="metric of a backfill")
    parser.add_argument("--max-steps", type=int, help="chunks to process in this invocation (requested)")
    parser.add_argument("--first", help="first day to rebuild (rollup)")
    parser.add_argument("--last", help="last day to rebuild (rollup)")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--logins-rollup", help="folder of the user-day rollup, read in place of the login log")
    source.add_argument("--logins-table", help="catalog table of the login log")
    parser.add_argument(
        "--registrations-table",
        help="catalog table of the registration log, e.g. one bucketed by uid, env_code, game_id",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = SparkSession.builder.appName(f"playerpulse-{args.job}").getOrCreate()

    def needed(option: str) -> str:
        return getattr(args, option) or parser.error(f"--{option.replace('_', '-')} is required")

    if args.logins_rollup:
        logins = spark.read.schema(ROLLUP_SCHEMA).parquet(args.logins_rollup)
    else:
        logins = spark.table(args.logins_table) if args.logins_table else read_logins(spark, needed("tables"))
    if args.registrations_table:
        registers = spark.table(args.registrations_table)
    else:
        registers = None if args.job == "rollup" else read_registers(spark, needed("tables"))

    if args.job == "rollup":
        if args.logins_rollup:
            parser.error("a rollup is made from the login log, not from --logins-rollup")
        table_jobs.refresh_user_day_rollup(logins, needed("target"), args.first, args.last)
    elif args.job in METRIC_NAMES:
        target = args.target or f"{run_folder(spark, args.job)}/{args.job}"
        result, _ = metric_jobs.compute_and_write(args.job, logins, registers, needed("run_date"), target)
        result.show()
    elif args.job == "daily":
        root = args.target or run_folder(spark, "daily")
        catalog_jobs.run_metrics_with_preview(logins, registers, needed("run_date"), root).show()
    elif args.job == "backfill":
        backfill_jobs.run_backfill(spark, needed("metric"), needed("tables"), args.target, logins, registers)
    else:
        requests = read_run_requests(spark, needed("tables"))
        ledger = incremental.run_requested_units(
            spark, logins, registers, requests, needed("target"), max_steps=args.max_steps
        )
        ledger.groupBy("metric").sum("rows_written").show()


if __name__ == "__main__":
    main()
