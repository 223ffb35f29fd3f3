"""Restartable jobs that keep tables current in steps.

Each job records its progress durably, next to the tables it writes, as
small append-only Parquet ledgers; it can be stopped at any point and
started again, and it then skips what is recorded as done and redoes the
rest. Every table write replaces whole partitions (dynamic partition
overwrite) or writes a new snapshot folder, so redoing a step that was
interrupted after its write but before its ledger entry leaves no
duplicate. Ledgers are only appended to, never rewritten.

* ``run_requested_units`` -- works through every requested (metric, run
  date) of ``run_requests``, a chunk of run dates per metric at a time.
* ``refresh_dau_by_bookmark`` -- reads only login rows above a stored id
  bookmark and recomputes the DAU of every date such a batch touches.
* ``merge_batch`` -- folds the registration log, in id batches, into a
  registry of one row per (environment, game, user).

``max_steps`` bounds the work of one invocation (for a scheduler with a
time budget); the next invocation continues where it stopped.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from playerpulse.functions.dates import event_date, in_days
from playerpulse.jobs.metric_jobs import RUN_REPORT_SCHEMA
from playerpulse.plans.backfill import backfill
from playerpulse.plans.metrics import DAU_EVERY_DAY_SQL, METRIC_NAMES, dau_every_day
from playerpulse.schemas import DAU_SCHEMA
from playerpulse.session import materialize, run_folder
from playerpulse.sinks.tables import append, read_back, write_unless_empty
from playerpulse.sources.tables import read_logins, read_registers, read_run_requests

log = logging.getLogger("playerpulse.incremental")

BOOKMARK_SCHEMA = StructType([StructField("bookmark", LongType())])


def _bookmark(spark: SparkSession, path: str) -> int | None:
    row = read_back(spark, path, BOOKMARK_SCHEMA).agg(F.max("bookmark")).first()
    return None if row is None else row[0]


def _id_range(df: DataFrame) -> tuple[int | None, int | None]:
    row = df.agg(F.min("id"), F.max("id")).first()
    return row[0], row[1]


# ---- requested metric runs ---------------------------------------------


def run_requested_units(
    spark: SparkSession,
    logins: DataFrame,
    registers: DataFrame,
    run_requests: DataFrame,
    root: str,
    chunk_size: int = 200,
    max_steps: int | None = None,
) -> DataFrame:
    """Compute every pending (metric, run date) unit and write it under ``root``.

    A unit's rows go to ``<root>/<metric>`` in partition ``run_date=...``;
    finished units are recorded in ``<root>/_units`` with their row count.
    Returns the ledger: one row per finished unit.
    """
    ledger = f"{root}/_units"
    units = run_requests.where(F.col("run_date").isNotNull()).select("metric", "run_date").distinct()
    done = read_back(spark, ledger, RUN_REPORT_SCHEMA).select("metric", "run_date")
    pending = units.join(done, ["metric", "run_date"], "left_anti")
    # The pending list is the job's plan: at most one row per metric and
    # requested day, small enough to hold on the driver.
    plan: dict[str, list[dt.date]] = defaultdict(list)
    for row in pending.orderBy("metric", "run_date").collect():
        if row["metric"] in METRIC_NAMES:
            plan[row["metric"]].append(row["run_date"])
        else:
            log.warning("skipping unknown metric %r", row["metric"])
    steps = 0
    for metric, dates in plan.items():
        for i in range(0, len(dates), chunk_size):
            if max_steps is not None and steps >= max_steps:
                return read_back(spark, ledger, RUN_REPORT_SCHEMA)
            chunk = spark.createDataFrame([(d,) for d in dates[i : i + chunk_size]], "run_date date")
            result = materialize(backfill(metric, logins, registers, chunk))
            write_unless_empty(
                result, f"{root}/{metric}", partition_by=["run_date"], replace=True, materialized=True
            )
            counts = result.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_written"))
            finished = chunk.join(counts, "run_date", "left").select(
                F.lit(metric).alias("metric"),
                "run_date",
                F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
            )
            append(finished, ledger)
            steps += 1
    return read_back(spark, ledger, RUN_REPORT_SCHEMA)


def backfill_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requested metric runs, interrupted after two chunks and then resumed."""
    root = run_folder(spark, "requested-runs")
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    requests = read_run_requests(spark, tables_dir)
    run_requested_units(spark, logins, registers, requests, root, max_steps=2)
    return run_requested_units(spark, logins, registers, requests, root)


# ---- DAU kept current from an id bookmark ------------------------------


def refresh_dau_by_bookmark(
    spark: SparkSession,
    logins: DataFrame,
    registers: DataFrame,
    root: str,
    batch_ids: int,
    max_steps: int | None = None,
) -> DataFrame:
    """Bring the DAU table under ``root`` up to the newest login id.

    Each step takes the rows with id in ``(bookmark, bookmark + batch_ids]``,
    finds the login dates they touch, recomputes those dates from every
    row read so far (id up to the new bookmark) against the whole
    registration log, replaces those date partitions, then records the
    new bookmark. A late row (high id, old date) re-derives its own date.
    """
    table, marks = f"{root}/dau", f"{root}/_bookmark"
    low, high = _id_range(logins)
    if high is None:
        return read_back(spark, table, DAU_SCHEMA)
    mark = _bookmark(spark, marks)
    mark = low - 1 if mark is None else mark
    steps = 0
    while mark < high and (max_steps is None or steps < max_steps):
        upper = min(mark + batch_ids, high)  # ids past the last one read may still arrive
        batch = logins.where((F.col("id") > mark) & (F.col("id") <= upper))
        # The dates a batch touches are a calendar-bounded list; as literals
        # they bound the scan of the rows read so far (pushed to Parquet).
        touched = [
            r[0]
            for r in batch.where(F.col("created_dt").isNotNull())
            .select(event_date("created_dt"))
            .distinct()
            .collect()
        ]
        if touched:
            redo = in_days(logins.where(F.col("id") <= upper), touched)
            write_unless_empty(dau_every_day(redo, registers), table, partition_by=["login_date"], replace=True)
        append(spark.createDataFrame([(upper,)], BOOKMARK_SCHEMA), marks)
        mark, steps = upper, steps + 1
    return read_back(spark, table, DAU_SCHEMA)


def dau_incremental_bookmark(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """DAU for every date, built in ``batches`` id batches with a stop and restart."""
    root = run_folder(spark, "dau-bookmark")
    logins, registers = read_logins(spark, tables_dir), read_registers(spark, tables_dir)
    low, high = _id_range(logins)
    size = max(1, -(-((high or 0) - (low or 0) + 1) // batches))
    refresh_dau_by_bookmark(spark, logins, registers, root, size, max_steps=batches // 2)
    return refresh_dau_by_bookmark(spark, logins, registers, root, size)


# ---- registration registry ---------------------------------------------

REGISTRY_KEYS = ["env_code", "game_id", "uid"]

REGISTRY_SCHEMA = StructType(
    [
        StructField("env_code", StringType()),
        StructField("game_id", LongType()),
        StructField("uid", LongType()),
        StructField("first_registered_at", TimestampNTZType()),
        StructField("last_registered_at", TimestampNTZType()),
        StructField("latest_country", StringType()),
        StructField("registrations", LongType()),
        StructField("latest_at", TimestampNTZType()),
        StructField("latest_id", LongType()),
    ]
)

MERGE_LEDGER_SCHEMA = StructType(
    [StructField("bookmark", LongType()), StructField("snapshot", StringType())]
)


def summarize_registrations(batch: DataFrame) -> DataFrame:
    """One registry row per key of a batch of registration rows."""
    dated = F.col("created_dt").isNotNull()
    latest = F.when(dated, F.struct("created_dt", "id"))
    keyed = batch.where(F.col("env_code").isNotNull() & F.col("game_id").isNotNull() & F.col("uid").isNotNull())
    summary = keyed.groupBy(*REGISTRY_KEYS).agg(
        F.min("created_dt").alias("first_registered_at"),
        F.max("created_dt").alias("last_registered_at"),
        F.max_by("country_code", latest).alias("latest_country"),
        F.max(latest).alias("latest"),
        F.count_distinct("id").alias("registrations"),
    )
    return summary.select(
        *REGISTRY_KEYS,
        "first_registered_at",
        "last_registered_at",
        "latest_country",
        "registrations",
        F.col("latest.created_dt").alias("latest_at"),
        F.col("latest.id").alias("latest_id"),
    )


def merge_into_registry(registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert: keys only in one side are kept, keys in both are combined."""
    a, b = registry.alias("a"), summary.alias("b")
    joined = a.join(b, [a[k] == b[k] for k in REGISTRY_KEYS], "full_outer")
    key_cols = [F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in REGISTRY_KEYS]
    a_key = F.struct(F.col("a.latest_at"), F.col("a.latest_id"))
    b_key = F.struct(F.col("b.latest_at"), F.col("b.latest_id"))
    b_wins = F.col("b.latest_at").isNotNull() & (F.col("a.latest_at").isNull() | (b_key > a_key))
    return joined.select(
        *key_cols,
        F.least("a.first_registered_at", "b.first_registered_at").alias("first_registered_at"),
        F.greatest("a.last_registered_at", "b.last_registered_at").alias("last_registered_at"),
        F.when(b_wins, F.col("b.latest_country")).otherwise(F.col("a.latest_country")).alias("latest_country"),
        (F.coalesce("a.registrations", F.lit(0)) + F.coalesce("b.registrations", F.lit(0))).alias("registrations"),
        F.when(b_wins, F.col("b.latest_at")).otherwise(F.col("a.latest_at")).alias("latest_at"),
        F.when(b_wins, F.col("b.latest_id")).otherwise(F.col("a.latest_id")).alias("latest_id"),
    )


def _current_registry(spark: SparkSession, ledger: str) -> tuple[int | None, DataFrame]:
    last = read_back(spark, ledger, MERGE_LEDGER_SCHEMA).orderBy(F.desc("bookmark")).limit(1).collect()
    if not last:
        return None, spark.createDataFrame([], REGISTRY_SCHEMA)
    return last[0]["bookmark"], spark.read.schema(REGISTRY_SCHEMA).parquet(last[0]["snapshot"])


def merge_batch(spark: SparkSession, batch: DataFrame, root: str, upper: int) -> DataFrame:
    """Merge registration rows with id up to ``upper`` into the registry at ``root``.

    Rows at or below the registry's bookmark were merged already and are
    ignored, so merging a batch again changes nothing. Each merge writes a
    new snapshot folder, then records it in the ledger.
    """
    ledger = f"{root}/_merges"
    mark, registry = _current_registry(spark, ledger)
    fresh = batch if mark is None else batch.where(F.col("id") > mark)
    if mark is not None and upper <= mark:
        return registry
    merged = merge_into_registry(registry, summarize_registrations(fresh.where(F.col("id") <= upper)))
    snapshot = f"{root}/snapshots/upto={upper}"
    merged.write.mode("overwrite").parquet(snapshot)
    append(spark.createDataFrame([(upper, snapshot)], MERGE_LEDGER_SCHEMA), ledger)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(snapshot)


REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields if f.name not in ("latest_at", "latest_id")]


def user_registry_upsert(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """The registry after merging the registration log in id batches.

    The second batch is merged twice to show that a repeated merge is a no-op.
    """
    root = run_folder(spark, "registry")
    registers = read_registers(spark, tables_dir)
    low, high = _id_range(registers)
    if high is None:
        return spark.createDataFrame([], REGISTRY_SCHEMA).select(*REGISTRY_COLUMNS)
    size = max(1, -(-(high - low + 1) // batches))
    bounds = [min(high, low - 1 + size * (i + 1)) for i in range(batches)]
    registry = None
    for i, upper in enumerate(bounds):
        lower = low - 1 if i == 0 else bounds[i - 1]
        batch = registers.where((F.col("id") > lower) & (F.col("id") <= upper))
        registry = merge_batch(spark, batch, root, upper)
        if i == 1:
            registry = merge_batch(spark, batch, root, upper)
    return registry.select(*REGISTRY_COLUMNS)


# ---- definitions in SQL, used as independent checks ---------------------

DAU_INCREMENTAL_BOOKMARK_SQL = DAU_EVERY_DAY_SQL

USER_REGISTRY_UPSERT_SQL = """
WITH k AS (SELECT * FROM log_register
           WHERE env_code IS NOT NULL AND game_id IS NOT NULL AND uid IS NOT NULL),
agg AS (SELECT env_code, game_id, uid, MIN(created_dt) AS first_registered_at,
               MAX(created_dt) AS last_registered_at, COUNT(DISTINCT id) AS registrations
        FROM k GROUP BY 1, 2, 3),
lat AS (SELECT env_code, game_id, uid, country_code AS latest_country FROM (
          SELECT *, row_number() OVER (PARTITION BY env_code, game_id, uid
                                       ORDER BY created_dt DESC, id DESC) AS rn
          FROM k WHERE created_dt IS NOT NULL) r WHERE rn = 1)
SELECT agg.env_code, agg.game_id, agg.uid, agg.first_registered_at, agg.last_registered_at,
       lat.latest_country, agg.registrations
FROM agg LEFT JOIN lat USING (env_code, game_id, uid)
"""


def requested_units_sql() -> str:
    """SQL (DuckDB) of the ledger ``backfill_resume_after_stop`` returns."""
    from playerpulse.plans import backfill as b

    per_metric = {
        "dau": b.DAU_BACKFILL_SQL,
        "wau": b.WAU_BACKFILL_SQL,
        "mau": b.MAU_BACKFILL_SQL,
        "nru": b.NRU_BACKFILL_SQL,
        "retention": b.RETENTION_BACKFILL_SQL,
    }
    counts = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, run_date, COUNT(*) AS n FROM ({sql}) x GROUP BY 2"
        for m, sql in per_metric.items()
    )
    return f"""
WITH u AS (SELECT DISTINCT metric, run_date FROM run_requests WHERE run_date IS NOT NULL),
c AS ({counts})
SELECT u.metric, u.run_date, COALESCE(c.n, 0) AS rows_written
FROM u LEFT JOIN c ON c.metric = u.metric AND c.run_date = u.run_date
"""
