"""The text operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm import (
    fill_in_middle, licenses, line_dedup, merkle, mixing, near_vectors, packing, quality, repeats, secrets, simhash, suffix_tree, token_counts,
)
from playerpulse.llm.store import read_table
from playerpulse.llm.tokens import tokenizer_file


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, up to 4 differing bits."""
    return simhash.near_duplicate_classes(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_scan(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mixing.mix(read_table(spark, tables_dir, "documents"), copy_column="copy")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, cosine 0.98 or more within a label."""
    return near_vectors.near_vector_classes(read_table(spark, tables_dir, "embeddings"), cosine=0.98)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree trained on nine tenths of them."""
    return suffix_tree.suffix_tree_scores(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 400-byte strings found elsewhere are removed."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines that an other, newer one of three or more holds."""
    kept = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document's place in the dataset, tried on partly damaged copies.

    Where the checksum of the id is even, the copy lost its line feeds; its
    leaf must lead to the root only if it had none.
    """
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = merkle.leaf_digest(text=F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    proofs = merkle.manifest(read_table(spark, tables_dir, "documents"), fanout=3, also={"copy": copy})
    proofs = proofs.withColumn("folded_root", merkle.recomputed_root(F.col("copy"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents rearranged for filling in the middle, and of the texts restored."""
    return fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"), seed=7).drop("output")
