"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.store import stored
from playerpulse.llm.tokens import word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_content: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's tokens and an end token, cut only where longer than ``size``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content)
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(content.value)
        for batch in batches:
            rows = []
            texts = tokenizer.encode(text.as_py() or "" for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), ("int64", "int32", "int64", "int64", "int64"))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin with room."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = size, opened, opened + 1
        bins[item] = chosen
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, size: int) -> np.ndarray:
    """Local search that empties underfull bins by moves and exchanges.

    Starting with the emptiest, a bin moves an item to a fuller one, or
    exchanges it there for one shorter item, or for two (next to each other
    by length) that are shorter together. Every step makes the fuller bin
    fuller still, so the sum of squared fills rises and the search ends:
    when the bins are as few as the lengths allow, or when no bin has a step
    left.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = max(-(-int(lengths.sum()) // size), np.count_nonzero(2 * lengths > size))
    held = [set() for _ in fill]
    for item, of in enumerate(bins.tolist()):
        held[of].add(item)
    offers, stuck = None, 0
    while np.count_nonzero(fill) > least:
        if offers is None:
            offers, lows = _Offers(lengths, bins, fill, size), np.argsort(fill, kind="stable")
            lows = lows[fill[lows] > 0]
        if stuck == len(lows):
            break
        low = int(lows[stuck])
        step = offers.best_step(held[low], low)
        if step is None:
            stuck += 1
            continue
        item, other, back = step
        for moved, source, target in [(item, low, other), *((one, other, low) for one in back)]:
            held[source].remove(moved)
            held[target].add(moved)
            bins[moved] = target
            fill[source] -= lengths[moved]
            fill[target] += lengths[moved]
        offers, stuck = None, 0
    return bins


class _Offers:
    """What each bin could give back for an item, in order of the room it has.

    An offer is nothing, one item, or two items next to each other by
    length. For each length given back only the offer of the bin with the
    most room matters, so one table over lengths answers for all bins.
    """

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, size: int) -> None:
        order = np.lexsort((lengths, bins))
        of, long = bins[order], lengths[order]
        pair = np.flatnonzero(of[1:] == of[:-1])
        open_bins = np.flatnonzero(fill)
        owner = np.concatenate((open_bins, of, of[pair]))
        given = np.concatenate((np.zeros(len(open_bins), np.int64), long, long[pair] + long[pair + 1]))
        first = np.concatenate((np.full(len(open_bins), -1), order, order[pair]))
        second = np.concatenate((np.full(len(open_bins) + len(of), -1), order[pair + 1]))
        self.rank = np.empty(len(fill), np.int64)
        self.rank[np.argsort(-fill, kind="stable")] = np.arange(len(fill))  # the fullest bin first
        by_rank = np.argsort(self.rank[owner], kind="stable")
        self.owner, self.given, self.first, self.second = owner[by_rank], given[by_rank], first[by_rank], second[by_rank]
        self.ranks, self.room = self.rank[self.owner], size - fill[self.owner]
        self.lengths, self.size = lengths, size

    def best_step(self, items: set[int], low: int) -> tuple[int, int, list[int]] | None:
        """The item of bin ``low`` that a fuller bin gains most by, that bin, and what it gives back."""
        upto = int(np.searchsorted(self.ranks, self.rank[low]))
        offer = np.full(self.size + 1, -1)
        offer[self.given[:upto]] = np.arange(upto)  # the last one has the most room
        reach = np.where(offer >= 0, np.arange(self.size + 1) + self.room[offer], 0)
        best, gain = None, 0
        for item in sorted(items):
            length = int(self.lengths[item])
            fits = reach[:length] >= length
            back = int(np.argmax(fits))
            if fits[back] and length - back > gain:
                best, gain = (item, int(offer[back])), length - back
        if best is None:
            return None
        item, at = best
        return item, int(self.owner[at]), [int(part[at]) for part in (self.first, self.second) if part[at] >= 0]


def pack(docs: DataFrame, tokenizer_content: str, size: int = 2048, end_id: int = 0, group: int = 20_000) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of the
    little-endian 32-bit ids), ``sequence_id`` and ``offset`` in the
    sequence. Each document ends with ``end_id``; only documents longer than
    a sequence are cut. Full pieces are sequences of their own; the others
    are dealt evenly into groups of about ``group`` pieces, whatever their
    ids, and each group is packed by best fit and then by local search. A
    group leaves at most a few underfull sequences, so the cost of splitting
    is a fraction of a thousandth. A null text is empty, an empty text is its
    end token; repeated rows are packed again; an empty table gives an empty
    result; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_content, size, end_id), "pieces")
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    groups = max(1, round(pieces.where(F.col("length") < size).count() / group))
    schema = f"{PIECES}, sequence_id long, offset long"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        rows["bin"] = empty_bins(lengths, best_fit(lengths, size), size)
        rows = rows.sort_values("bin", kind="stable")
        rows["offset"] = rows.groupby("bin")["length"].cumsum() - rows["length"]
        rows["sequence_id"] = rows["bin"] * groups + key[0]
        return rows[[name.split()[0] for name in schema.split(", ")]]

    short = numbered.where(F.col("length") < size).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    packed = short.groupBy("group").applyInPandas(run, schema)
    full = numbered.where(F.col("length") == size).select(
        *pieces.columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(full)
