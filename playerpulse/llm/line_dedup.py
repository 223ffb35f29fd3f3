"""Removal of lines that many documents share, through levelled runs of line hashes.

Documents are taken in batches, those with the largest ids first. A *run*
is a table of line keys sorted by hash, each with the number of documents
that hold it and the largest of their ids. Every batch is merge-joined with
the runs: keys that no run holds become a new run, the others are counted
as repeats of an earlier batch. When a level has collected ``fanout`` runs,
they are merged into one run of the next level, so a batch meets only a few
runs however many came before. All runs have the same hash buckets, so only
the batch's own keys are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.store import stored
from playerpulse.session import run_folder

HASH = ("high", "low")
#: Lines are sent on in Arrow batches of about this many rows.
BATCH_ROWS = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space, A-Z lower-cased; None if short."""
    key = line.strip().lower()  # bytes methods know ASCII white space and letters only
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``(doc_id, high, low)``: each document's different line keys, once each."""

    def rows(ids: list, digests: list) -> pa.RecordBatch:
        halves = pa.array(digests, pa.binary(16)).buffers()[1] if digests else pa.py_buffer(b"")
        both = pa.Array.from_buffers(pa.int64(), 2 * len(digests), [None, halves]).to_numpy()
        return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "high": both[::2], "low": both[1::2]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = {line_key(line, min_chars) for line in (text.as_py() or "").encode("utf-8", "replace").split(b"\n")}
                found.discard(None)
                digests += found
                ids += [doc_id] * len(found)
                if len(ids) >= BATCH_ROWS:
                    yield rows(ids, digests)
                    ids, digests = [], []
            yield rows(ids, digests)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, high long, low long")


class LineRuns:
    """Levels of sorted runs; no key is in two runs."""

    def __init__(self, spark: SparkSession, fanout: int = 4) -> None:
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _written(self, keys: DataFrame) -> DataFrame:
        """``keys`` as a bucketed, sorted table; only its files outlast this call."""
        name = f"line_run_{uuid.uuid4().hex}"
        writer = keys.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", run_folder(self.spark, "line-run")).saveAsTable(name)
        run = self.spark.table(name)
        run.schema  # resolved before the name goes
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def add(self, batch: DataFrame) -> DataFrame:
        """Add the line keys of a batch; returns the repeats, keys that earlier batches hold.

        ``batch`` is a table of ``line_keys``. Both the new run and the
        repeats have the columns ``high``, ``low``, ``docs`` and ``last_id``.
        """
        keys = batch.groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_id"))
        keys = stored(keys, "batch-keys")
        new = reduce(lambda rest, run: rest.join(run, list(HASH), "left_anti"), self.runs(), keys)
        run = self._written(new)
        repeats = keys.join(run, list(HASH), "left_anti") if self.runs() else keys.limit(0)
        self.levels[0].append(run)
        self._compact()
        return repeats

    def _compact(self) -> None:
        """Merge every full level into one run of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._written(reduce(DataFrame.union, runs)))
                self.levels[level] = []


def _batches(keys: DataFrame, batches: int) -> list[DataFrame]:
    """``keys`` in ranges of ``doc_id``, the largest first; null ids come last."""
    doc_id = F.col("doc_id")
    steps = [1 - step / batches for step in range(1, batches)]
    edges = keys.agg(F.percentile_approx(doc_id, steps, 10_000)).first()[0] or []
    edges = sorted(set(edges), reverse=True)
    lower = [doc_id > edge for edge in edges] + [F.lit(True)]
    upper = [F.lit(True)] + [doc_id.isNull() | (doc_id <= edge) for edge in edges]
    return [keys.where(above & below) for above, below in zip(lower, upper)]


def _without_lines(min_chars: int):
    """Column function: a text without the lines whose keys a flat array lists."""

    @F.pandas_udf("text string, n_dropped long")
    def run(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        kept, dropped = [], []
        for text, halves in zip(texts, gone):
            lines = (text or "").encode("utf-8", "replace").split(b"\n")
            left = lines
            if halves is not None:
                raw = np.asarray(halves, np.int64).tobytes()
                drop = {raw[at : at + 16] for at in range(0, len(raw), 16)}
                left = [line for line in lines if line_key(line, min_chars) not in drop]
            kept.append(b"\n".join(left).decode("utf-8", "replace"))
            dropped.append(len(lines) - len(left))
        return pd.DataFrame({"text": kept, "n_dropped": dropped})

    return run


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 8, fanout: int = 4) -> DataFrame:
    """Remove lines found in many documents, except from the newest of them.

    Lines are equal when they agree without outer ASCII white space and
    with A-Z lower-cased. A line of at least ``min_chars`` characters in at
    least ``min_docs`` documents stays only in the document with the
    largest ``doc_id`` that holds it, as often as it stands there.

    Returns the other columns of ``docs``, then the new ``text``, ``n_lines``
    (before) and ``n_dropped``; columns of those names are replaced. A null
    text counts as empty, which is one empty line. Every row is a document,
    so repeated rows count each; rows that share the largest id all keep
    their lines. Rows with a null id count as documents, and lose no line.
    """
    keys = stored(line_keys(docs, min_chars), "line-keys")
    runs = LineRuns(docs.sparkSession, fanout)
    repeats = [runs.add(batch) for batch in _batches(keys, batches)]
    counts = reduce(DataFrame.union, runs.runs() + repeats).groupBy(*HASH)
    common = counts.agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id")).where(F.col("docs") >= min_docs)
    common = stored(common.select(*HASH, "last_id"), "common-lines")
    gone = keys.join(common, list(HASH)).where("doc_id <> last_id").groupBy(F.col("doc_id").alias("of"))
    gone = gone.agg(F.flatten(F.collect_set(F.array(*HASH))).alias("keys"))
    # Always a merge join: the list of removed lines grows with the documents.
    joined = docs.alias("d").join(gone.hint("merge").alias("g"), F.col("d.doc_id") == F.col("g.of"), "left")
    text = F.coalesce("d.text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    new = _without_lines(min_chars)("d.text", "g.keys")
    parts = joined.select(F.struct("d.*").alias("row"), new.alias("new"), n_lines.cast("long").alias("n_lines"))
    changed = {"text": F.col("new.text"), "n_lines": F.col("n_lines"), "n_dropped": F.col("new.n_dropped")}
    same = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in changed]
    return parts.select(*same, *[column.alias(name) for name, column in changed.items()])
