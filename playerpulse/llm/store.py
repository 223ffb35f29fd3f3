"""Reading the text tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playerpulse.session import run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it from there.

    The copy outlives any executor, cuts the lineage, and gives later
    joins plain scans on both sides, so that adaptive execution can split
    a partition that one hot key fills.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
