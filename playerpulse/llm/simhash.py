"""Near-duplicate texts by SimHash, found through Golay-code fuzzy hashing.

A text's 64-bit fingerprint is cut into three segments. Each is read as a
word of the binary Golay code of length 23, in which every word lies within
three bits of exactly one codeword, whose index stands for the word and its
neighbourhood. Two fingerprints that differ in at most four bits are of one
of two kinds.

Either they agree in a whole segment; then one of the other two differs in
two bits at most, and both of its words have a common one-bit neighbour.
Such pairs meet on the equal segment's value together with an index that
the neighbours decode to. The value alone would not do: it has 21 bits, so
in a large corpus nearly all pairs that share it are far apart.

Or two of their segments differ in exactly one bit each (more would need
five). Such pairs meet on the indices of both segments: a word of even
parity gives its own, one of odd parity all that its one-bit neighbours
decode to. Words one bit apart have opposite parity, so they always share
an index. Every pair that meets is verified by its number of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.components import connected_components
from playerpulse.llm.store import stored

#: First bit and width of the three fingerprint segments.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased; words are runs without ASCII white space; every
    shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; null or blank text gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-shingle_words] + 1))
        shingles = [joined[a:z] for a, z in zip(starts.tolist(), ends[shingle_words - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        part = shingles[at : at + (1 << 16)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(HASH_SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, *also: str) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, and the columns ``also``; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            columns = {"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))}
            yield pa.record_batch(columns | {name: batch[name] for name in also})

    ids = docs.select(F.col("doc_id").cast("long"), "text", *also)
    fields = ["doc_id long", "fingerprint long", *[f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in also]]
    return ids.mapInArrow(run, ", ".join(fields))


@cache
def _golay_leaders() -> np.ndarray:
    """The error pattern of up to three bits for each of the 2048 syndromes."""
    leaders = np.zeros(2048, np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(23), size):
            word = sum(1 << b for b in bits)
            leaders[_syndrome(np.array([word]))[0]] = word
    return leaders


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word's polynomial by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


def golay_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the only codeword within three bits of each 23-bit word."""
    return (words ^ _golay_leaders()[_syndrome(words)]) >> 11


def _near_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the codeword indices that each word's one-bit neighbours decode to."""
    near = np.stack([golay_index(words ^ (1 << bit)) for bit in range(23)], axis=1)
    packed = np.unique((np.arange(len(words))[:, None] << 12 | near).ravel())
    return packed >> 12, packed & 4095


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys on which near fingerprints meet: row numbers, keys and sides.

    Side 2 meets side 2 (an equal segment, whose number is the second
    to fourth bit of the key); side 0 meets side 1 (segments of opposite
    parity).
    """
    words = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [_near_indices(word) for word in words]
    rows, keys, sides = [], [], []
    for equal, word in enumerate(words):
        for order, other in enumerate(number for number in range(3) if number != equal):
            row, code = near[other]
            rows.append(row)
            keys.append((word[row] << 12 | code) << 4 | equal << 1 | order)
            sides.append(np.full(len(row), 2))
    odd = [np.bitwise_count(word) & 1 == 1 for word in words]
    indices = []
    for word, is_odd, (row, code) in zip(words, odd, near):
        even = np.flatnonzero(~is_odd)
        indices.append((np.concatenate((even, row[is_odd[row]])), np.concatenate((golay_index(word[even]), code[is_odd[row]]))))
    for number, (i, j) in enumerate(combinations(range(3), 2)):
        (row_i, code_i), (row_j, code_j) = indices[i], indices[j]
        by_row = np.argsort(row_j, kind="stable")
        count = np.bincount(row_j, minlength=len(prints))
        first = np.cumsum(count) - count
        times = count[row_i]
        left = np.repeat(np.arange(len(row_i)), times)
        step = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
        right = by_row[first[row_i[left]] + step]
        row = row_i[left]
        parity_i, parity_j = odd[i][row].astype(np.int64), odd[j][row].astype(np.int64)
        rows.append(row)
        keys.append(((code_i[left] << 12 | code_j[right]) << 1 | (parity_i ^ parity_j)) << 4 | 6 + number)
        sides.append(parity_i)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one row per fingerprint. Pairs agreeing in a segment are
    taken at the first such segment only, so a pair appears a few times at
    most before repeats are dropped.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("three segments find pairs up to 4 bits apart")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for at in range(0, len(own), 20_000):
                part = own[at : at + 20_000]
                rows, keys, sides = meeting_keys(part.view(np.uint64))
                yield pa.record_batch({"key": keys, "side": sides.astype(np.int8), "print": part[rows]})

    keys = prints.select("fingerprint").mapInArrow(run, "key long, side byte, print long")
    left = keys.where("side <> 1").select("key", F.col("side").alias("side_a"), F.col("print").alias("a"))
    right = keys.where("side <> 0").select(F.col("key").alias("key_b"), F.col("side").alias("side_b"), F.col("print").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    part = [F.bit_count(differ.bitwiseAND(F.lit(((1 << width) - 1) << at if at < 42 else -1 << at))) for at, width in SEGMENTS]
    number = F.shiftright("key", 1).bitwiseAND(F.lit(7))
    first_equal = F.when(part[0] == 0, 0).when(part[1] == 0, 1).when(part[2] == 0, 2)
    met = F.when(
        F.col("side_a") == 2, (F.col("side_b") == 2) & (F.col("a") < F.col("b")) & (first_equal == number)
    ).otherwise((F.col("side_b") == 1) & first_equal.isNull())
    # The keys are many times larger than the table they are estimated from: never broadcast them.
    pairs = left.join(right.hint("merge"), (F.col("key") == F.col("key_b")) & (F.bit_count(differ) <= max_bits) & met)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document with its near-duplicate class.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable through
    fingerprints at most ``max_bits`` bits apart. Equal fingerprints are
    folded to one row before any comparison, so a text repeated a million
    times costs as much as one. Null and blank texts share fingerprint 0.
    Repeated rows stay repeated; a null ``doc_id`` keeps its row and never
    names a class, unless the class has no other (then the class is null).
    An empty table gives an empty result; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    linked = stored(
        distinct.join(roots, F.col("fingerprint") == F.col("node")).select("fingerprint", "root", "first_id"), "classes"
    )
    classes = linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = linked.join(stored(classes, "class-names"), "root").select(F.col("fingerprint").alias("node"), "class_id")
    names = distinct.join(named, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("class_id", "first_id").alias("component_id")
    )
    return marked.join(stored(names, "names"), F.col("fingerprint") == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def file_row() -> Column:
    """Names a row of a table that is read straight from Parquet files."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def first_of_each_class(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, row: Column | None = None) -> DataFrame:
    """One row of each near-duplicate class, all columns kept.

    The row with the smallest ``doc_id`` stays, one without an id only if
    its class has no other; of several with that id, any one. Documents that
    share an id but not a class are told apart. ``row`` is a column that
    names each row and never changes, such as ``file_row()``; without it
    ``docs`` are written once and the rows of the copy are named.
    """
    if row is None:
        docs, row = stored(docs, "documents"), file_row()
    named = docs.select("doc_id", "text", row.alias("row"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    marked = fingerprints(named, shingle_words, "row").groupBy("fingerprint").agg(F.min(order).alias("first"))
    distinct = stored(marked, "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    firsts = linked.groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first")["row"].alias("kept_row"))
    # Always a merge join: the kept rows grow with the documents, and so does the shuffle.
    kept = stored(firsts.select("kept_row"), "kept").hint("merge")
    return docs.withColumn("_row", row).join(kept, F.col("_row") == F.col("kept_row"), "left_semi").drop("_row")
