"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.store import stored


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean number of copies of each source's documents, with the Poisson table.

    A source's target share of the characters is its weight among the
    sources present, or its size to the power ``temperature``; sources
    without a weight get none. ``steps`` holds the cumulative chances of 0,
    1, 2... copies, up to where only rounding is left.
    """
    sizes = docs.groupBy(F.col("source").alias("of")).agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(part) for pair in weights.items() for part in pair])
        target = F.coalesce(given[F.coalesce("of", F.lit(""))], F.lit(0.0))
    shares = stored(sizes.withColumn("target", target.cast("double")), "sources")
    total = shares.agg(F.sum("size").alias("size"), F.sum("target").alias("target")).first()
    scale = epochs * (total["size"] or 0) / (total["target"] or 1.0)
    rates = shares.withColumn("rate", F.col("target") * scale / F.col("size"))
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")

    def add(state, copies):
        log_chance = copies * F.log("rate") - F.col("rate") - state["log_factorial"] - F.log(copies)
        chance = F.when(F.col("rate") > 0, F.exp(log_chance)).otherwise(0.0)
        upto = state["upto"] + chance
        return F.struct(
            upto.alias("upto"), (state["log_factorial"] + F.log(copies)).alias("log_factorial"),
            F.concat(state["steps"], F.array(upto)).alias("steps"),
        )

    none = F.exp(-F.col("rate"))
    start = F.struct(none.alias("upto"), F.lit(0.0).alias("log_factorial"), F.array(none).alias("steps"))
    steps = F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["steps"])
    return stored(rates.select("of", "rate", steps.alias("steps")), "rates")


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, epochs: float = 1.0,
    seed: int = 7, copy_column: str | None = None,
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    Each document's hash under ``seed`` is the uniform number at which its
    source's Poisson distribution is inverted; it is repeated so many times,
    perhaps none, and the copies are dealt to partitions and ordered by a
    second hash, a shuffle over the whole table that gives the same order
    every time. Documents without a source form a source of their own (given
    weights name it ''). Null texts count as empty. Returns the columns of
    ``docs``, and the number of the copy from 1 as ``copy_column`` if named,
    which replaces a column of that name.
    Rows repeated in ``docs`` get the same number of copies each.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    row = F.struct(*[F.col(f"d.`{name}`") for name in docs.columns]).alias("row")
    joined = docs.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.of")))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "d.doc_id", "d.text"), 11) + 0.5) / float(1 << 53)
    copies = joined.select(row, F.size(F.filter("r.steps", lambda upto: uniform >= upto)).alias("copies"))
    each = copies.where("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    placed = each.withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy"))
    shuffled = placed.repartition("place").sortWithinPartitions("place")
    if copy_column is None:
        return shuffled.select("row.*")
    same = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() != copy_column.lower()]
    return shuffled.select(*same, F.col("copy").alias(copy_column))
