"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a table. The result of every stage is written
to shared storage and read again by the next, so a lost executor repeats
one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import mixing, packing, quality, secrets, simhash
from playerpulse.llm.store import read_table, stored
from playerpulse.llm.tokens import tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.trained_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.verdict(F.col("text"), model, spark)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class; ``docs`` are read from files."""
    return simhash.first_of_each_class(docs, shingle_words=4, max_bits=4, row=simhash.file_row())


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with secrets replaced by a mark, and their length renewed."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out to even out the sources, in random order."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
