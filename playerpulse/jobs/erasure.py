"""Erasing users from stored logs, as privacy requests demand.

A log is a set of Parquet files. Erasing writes new copies of the files
that hold a listed user, without their rows, and then a *file list* that
names these and all untouched files. The old files stay as they are until
their owner deletes them (the list names them as ``replaced``), so a run
that stops midway loses no row, and running it again starts afresh.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playerpulse.session import materialize, run_folder
from playerpulse.sources.tables import read_logins, read_registers

REPORT_SCHEMA = "log_name string, rows_before long, rows_erased long, users_erased long"


def _paths(files: DataFrame) -> list[str]:
    """File paths as a reader takes them; the metadata column encodes them as a URI does."""
    return [unquote(row["path"]) for row in files.select("path").distinct().collect()]


def erase_from_log(log: DataFrame, users: DataFrame, target: str) -> tuple[int, int, int]:
    """Write ``log`` without the rows of ``users`` (column ``uid``) to the new folder ``target``.

    ``log`` must be read straight from Parquet files. Returns its rows
    before, the rows erased and the listed users that had any. Rows without
    a ``uid`` and repeated rows stay as they are.
    """
    spark = log.sparkSession
    listed = users.where("uid IS NOT NULL").select("uid").distinct()
    path = F.col("_metadata.file_path").alias("path")
    files = materialize(log.groupBy(path).agg(F.count(F.lit(1)).alias("rows")))
    # Rows fold to one per file and user before they meet the list.
    hits = materialize(log.groupBy(path, "uid").agg(F.count(F.lit(1)).alias("rows")).join(listed, "uid", "left_semi"))
    touched = _paths(hits)
    replaced = files.join(hits.select("path").distinct(), "path", "left_semi").withColumn("state", F.lit("replaced"))
    kept = files.join(replaced, "path", "left_anti").withColumn("state", F.lit("current"))
    listing = replaced.unionByName(kept).select("path", "state")
    if touched:
        left = spark.read.schema(log.schema).parquet(*touched).join(listed, "uid", "left_anti")
        left.select(*log.columns).write.parquet(f"{target}/data")
        new = spark.read.parquet(f"{target}/data").select(path).distinct()
        listing = listing.unionByName(new.withColumn("state", F.lit("current")))
    listing.coalesce(1).write.parquet(f"{target}/files")
    before = files.agg(F.sum("rows")).first()[0] or 0
    erased, gone = hits.agg(F.sum("rows"), F.count_distinct("uid")).first()
    return before, erased or 0, gone


def read_erased_log(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The log that ``erase_from_log`` left, from its list of current files."""
    paths = _paths(spark.read.parquet(f"{target}/files").where("state = 'current'"))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def erase_from_logs(logs: dict[str, DataFrame], users: DataFrame, target: str) -> DataFrame:
    """Erase ``users`` from every named log; one report row per log."""
    users = materialize(users.select("uid"))  # the list may come from a log itself
    report = [(name, *erase_from_log(log, users, f"{target}/{name}")) for name, log in logs.items()]
    return users.sparkSession.createDataFrame(report, REPORT_SCHEMA)


def erase_users(spark: SparkSession, tables_dir: str, users: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Erase a list of users from both logs and report what was removed.

    Without a list, everyone who ever registered from Germany is erased.
    """
    logs = {"log_login": read_logins(spark, tables_dir), "log_register": read_registers(spark, tables_dir)}
    if users is None:
        users = logs["log_register"].where("country_code = 'DE'")
    return erase_from_logs(logs, users, target or run_folder(spark, "erasure"))


ERASE_USERS_SQL = """
WITH listed AS (SELECT DISTINCT uid FROM log_register WHERE country_code = 'DE' AND uid IS NOT NULL)
SELECT 'log_login' AS log_name, COUNT(*) AS rows_before, COUNT(l.uid) AS rows_erased, COUNT(DISTINCT l.uid) AS users_erased
FROM log_login LEFT JOIN listed l USING (uid)
UNION ALL
SELECT 'log_register', COUNT(*), COUNT(l.uid), COUNT(DISTINCT l.uid) FROM log_register LEFT JOIN listed l USING (uid)
"""
