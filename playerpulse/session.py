"""Where jobs keep their scratch and output folders.

Jobs that cut lineage or write intermediate tables put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. On a local
session without that setting, a private folder is made and registered as
the checkpoint folder; on a cluster the setting is required, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, as the session names it.

    Also makes it the SparkContext's checkpoint folder when only the
    configuration names it, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="playerpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (root or sc.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/playerpulse/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder; read it from there.

    Used for small results that are counted, previewed and written: the
    plan behind them runs once, the copy survives the loss of an executor,
    and unlike a cached plan its partitions are sized by adaptive
    execution.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it from there.

    For one side of a join whose other side has hot keys: adaptive execution
    splits a hot partition only where both sides come straight from a
    shuffle of a scan, not from an aggregate or a checkpoint that is
    partitioned already.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
