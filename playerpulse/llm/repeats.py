"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is named by a polynomial hash taken from
prefix hashes. Windows are grouped by an anchor, the smallest hash of the
shorter strings inside them: equal windows have equal anchors, and one anchor
serves a whole run of neighbouring windows. So the corpus is first compared by
anchors, about one for every fifty bytes; runs that are equal as a whole are
settled at once, and only windows at the edges of repeated passages are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.store import stored

STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)
BLOCK = 1 << 18


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads all bits of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Hashes of any strings of one text, from the hashes of its prefixes."""

    def __init__(self, text: bytes) -> None:
        codes = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))[np.frombuffer(text, np.uint8)]
        self.up = np.cumprod(np.full(len(text) + 1, STEP, np.uint64))
        self.down = np.cumprod(np.full(len(text) + 1, UNSTEP, np.uint64))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * self.up[:-1], dtype=np.uint64)))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash of the string at each start."""
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: start, size, anchor, hash of the run, times.

    ``times`` is 2 where the anchor occurs again in the same text. Long texts are
    taken in blocks, with runs ending at their borders.
    """
    parts = []
    inner = 3 * length // 4
    width = length - inner + 1
    for at in range(0, len(text) - length + 1, BLOCK):
        hashes = PrefixHashes(text[at : at + BLOCK + length - 1])
        short = hashes.of(np.arange(len(hashes.sums) - inner), inner)
        anchor = _slide(short, width, np.minimum)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        size = np.diff(np.r_[first, len(anchor)])
        padded = np.concatenate((np.zeros(width - 1, np.uint64), anchor, np.zeros(width - 1, np.uint64)))
        chosen = short[_slide(padded, width, np.maximum) == short]
        values, counts = np.unique(chosen, return_counts=True)
        times = 1 + (counts[np.searchsorted(values, anchor[first])] > 1)
        parts.append((first + at, size, anchor[first], hashes.of(first, size + length - 1), times))
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else tuple(np.zeros(0, np.uint64) for _ in range(5))


def _text_id(text: str = "text"):
    """Name of a text by its content, so that equal texts are handled as one."""
    return F.xxhash64(F.lit(1), text).alias("text_id")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; strings never cross texts, and may overlap; all
    are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the bytes left) and
    ``spans``, the removed runs as (start, end). A null text is empty;
    repeated rows count as repeats of each other; null ids are kept; an empty
    table gives an empty result; other columns are ignored. Strings are told
    apart by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select("doc_id", _text_id(), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, text in zip(batch["text_id"], batch["text"]):
                start, size, anchor, whole, times = anchored_runs(text.as_py().encode("utf-8"), length)
                yield pa.record_batch({
                    "text_id": pa.array(np.full(len(start), text_id.as_py(), np.int64)), "start": start.astype(np.int64),
                    "size": size.astype(np.int32), "anchor": anchor.view(np.int64), "whole": whole.view(np.int64),
                    "times": times.astype(np.int32),
                })

    run_schema = "text_id long, start long, size int, anchor long, whole long, times int"
    long_enough = texts.where(F.octet_length("text") >= length).select(_text_id(), "text")
    runs = stored(long_enough.mapInArrow(list_runs, run_schema), "runs")
    again = runs.groupBy(F.col("anchor").alias("a")).agg(F.sum("times").alias("n")).where("n > 1").select("a")
    shared = stored(runs.join(stored(again, "anchors"), F.col("anchor") == F.col("a"), "left_semi"), "shared-runs")
    by_whole = shared.groupBy("whole", "size", "anchor").agg(
        F.count("*").alias("n"), F.min(F.struct("text_id", "start")).alias("one")
    )
    by_whole = stored(by_whole, "distinct-runs")
    settled = by_whole.where("n > 1").select(F.col("whole").alias("w"), F.col("size").alias("s"))
    edges = stored(by_whole.groupBy(F.col("anchor").alias("a")).agg(F.min("n").alias("n")).where("n = 1").select("a"), "edge-anchors")
    open_runs = by_whole.join(edges, F.col("anchor") == F.col("a"), "left_semi")
    whole_runs = shared.join(settled, (F.col("whole") == F.col("w")) & (F.col("size") == F.col("s")), "left_semi")
    # The texts with shared runs, once each, for the windows at the edges and for the result.
    touched = shared.select(F.col("text_id").alias("t")).distinct()
    bodies = stored(
        long_enough.join(stored(touched, "touched"), F.col("text_id") == F.col("t"), "left_semi").dropDuplicates(["text_id"]), "bodies"
    )
    wanted = open_runs.groupBy(F.col("one.text_id").alias("t")).agg(
        F.collect_list(F.struct("one.start", "size", F.least("n", F.lit(2)).cast("int").alias("n"))).alias("open")
    )

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, text, wanted_runs in zip(batch["text_id"], batch["text"], batch["open"]):
                raw = text.as_py().encode("utf-8")
                for run in wanted_runs.as_py():
                    begin = run["start"]
                    hashes = PrefixHashes(raw[begin : begin + run["size"] + length - 1]).of(np.arange(run["size"]), length)
                    yield pa.record_batch({
                        "text_id": pa.array(np.full(len(hashes), text_id.as_py(), np.int64)),
                        "start": np.arange(begin, begin + len(hashes)), "window": hashes.view(np.int64),
                        "times": np.full(len(hashes), run["n"], np.int32),
                    })

    windows = bodies.join(stored(wanted, "open-runs"), F.col("text_id") == F.col("t")).select("text_id", "text", "open")
    windows = stored(windows.mapInArrow(list_windows, "text_id long, start long, window long, times int"), "windows")
    twice = windows.groupBy(F.col("window").alias("w")).agg(F.sum("times").alias("n")).where("n > 1").select("w")
    repeated = windows.where("times = 1").join(stored(twice, "repeated-windows"), F.col("window") == F.col("w"), "left_semi")
    found = whole_runs.select("text_id", "start", "size").unionByName(repeated.select("text_id", "start", F.lit(1).alias("size")))
    places = found.distinct().groupBy(F.col("text_id").alias("t")).agg(F.collect_list(F.struct("start", "size")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_id, text, places in zip(batch["text_id"], batch["text"], batch["places"]):
                raw = np.frombuffer(text.as_py().encode("utf-8"), np.uint8)
                start = places.values.field("start").to_numpy()
                change = np.zeros(len(raw) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + places.values.field("size").to_numpy() + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8))).reshape(-1, 2)
                rows.append((text_id.as_py(), int(gone.sum()), sha256(raw[~gone].tobytes()).hexdigest(), turns.tolist()))
            ids, removed, digests, spans = zip(*rows)
            yield pa.record_batch({
                "t": pa.array(ids, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "digest": pa.array(digests),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            })

    changed = bodies.join(stored(places, "places"), F.col("text_id") == F.col("t")).select("text_id", "text", "places")
    changed = stored(changed.mapInArrow(cut, "t long, n_removed long, digest string, spans array<array<long>>"), "changed")
    return named.join(changed, F.col("text_id") == F.col("t"), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("digest", "sha").alias("kept_sha256"), F.coalesce("spans", F.array().cast("array<array<long>>")).alias("spans"),
    )
