"""Merkle manifest of a dataset: a digest per document, a tree per source, one root.

Leaves stand in order of ``doc_id`` within their source, but are never
sorted. Each source's ids are kept as a bitmap of 64-bit words, of which
only words with a bit are stored, so a source with few documents stays
small. A directory of set bits before each block and word then answers
where an id stands: bits before its word plus bits below its own.

Levels are built in *slots*: documents meet in groups of consecutive places,
each group becomes several levels of the tree at once, and only its top
moves on to the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.store import stored

#: Levels of the tree that one group of places is folded into at once.
LEVELS = 5
#: Columns of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"
SLOT_NAMES = ["tree", "group", "size", "slots", "top"]
DIGEST_CHARS = 64


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each after its length in bytes, ``-`` if null.

    Keyword arguments replace a field's column, as in ``text=...``.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _running(count: Column, order: str, *keys: str) -> Column:
    """Sum of ``count`` over the rows before this one."""
    window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(window), F.lit(0))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree``, and the tree's ``size``.

    The place is the number of smaller distinct ``id`` values in the tree,
    read from bitmaps; rows with equal ids share a place.
    """
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    masks = leaves.groupBy("tree", word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("mask"))
    words = stored(masks.withColumn("block", F.shiftright("word", 12)), "id-bitmaps")
    ids = F.bit_count("mask")
    blocks = words.groupBy("tree", "block").agg(F.sum(ids).alias("ids")).select(
        F.col("tree").alias("tree_of"), F.col("block").alias("block_of"), _running(F.col("ids"), "block", "tree").alias("earlier"),
        F.sum("ids").over(Window.partitionBy("tree")).alias("size"),
    )
    directory = words.withColumn("before", _running(ids, "word", "tree", "block")).join(
        blocks, (F.col("tree") == F.col("tree_of")) & (F.col("block") == F.col("block_of"))
    )
    directory = directory.select(
        F.col("tree").alias("in_tree"), F.col("word"), "mask", "size", (F.col("earlier") + F.col("before")).alias("before")
    )
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    placed = leaves.join(directory, (F.col("tree") == F.col("in_tree")) & (word == F.col("word")))
    place = F.col("before") + F.bit_count(F.col("mask").bitwiseAND(below))
    return placed.select(*leaves.columns, place.alias("place"), "size")


def fold(slots: list[str], fanout: int, levels: int | None) -> tuple[list[list[str]], str]:
    """Hash runs of ``fanout`` slots level by level; returns all levels and the top.

    Without ``levels`` it goes on until one digest is left.
    """
    built = []
    while len(built) != levels if levels is not None else len(slots) > 1 or len(slots[0]) > DIGEST_CHARS:
        built.append(slots)
        slots = [sha256("".join(slots[at : at + fanout]).encode()).hexdigest() for at in range(0, len(slots), fanout)]
    return built, slots[0]


def _slot_arrays(nodes: DataFrame, fanout: int) -> DataFrame:
    """Groups of consecutive places folded: ``tree``, ``group``, ``size``, ``slots`` and ``top``.

    ``slots`` lists the digests of each level below ``top``. Different
    leaves of one place stand behind each other in its slot.
    """
    width = fanout**LEVELS
    members = F.sort_array(F.collect_set(F.struct("place", "digest"))).alias("members")
    groups = nodes.groupBy("tree", F.call_function("div", "place", F.lit(width)).alias("group")).agg(F.max("size").alias("size"), members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built, tops = [], []
            for size, members in zip(batch["size"].to_pylist(), batch["members"]):
                slots: dict[int, str] = {}
                for member in members.as_py():
                    slots[member["place"]] = slots.get(member["place"], "") + member["digest"]
                levels, top = fold(list(slots.values()), fanout, LEVELS if size > width else None)
                built.append(levels)
                tops.append(top)
            slots = pa.array(built, pa.list_(pa.list_(pa.string())))
            yield pa.record_batch([batch["tree"], batch["group"], batch["size"], slots, pa.array(tops, pa.string())], SLOT_NAMES)

    return stored(groups.mapInArrow(run, "tree string, group long, size long, slots array<array<string>>, top string"), "merkle-slots")


def _steps(fanout: int) -> Column:
    """Siblings left and right of a node at each level of its group's slots."""
    powers = F.array(*[F.lit(fanout**level) for level in range(LEVELS)])
    local = F.col("place") % fanout**LEVELS

    def step(slots: Column, level: Column) -> Column:
        at = F.floor(local / F.get(powers, level)).cast("int")
        own = at % fanout
        run = F.slice(slots, at - own + 1, F.lit(fanout))
        shared = F.when(level == 0, F.get(run, own)).otherwise("")  # other leaves of the same place
        before, after = (F.call_function("substring_index", shared, F.col("digest"), F.lit(side)) for side in (1, -1))
        return F.struct(
            F.concat(F.array_join(F.slice(run, F.lit(1), own), ""), before).alias("left"),
            F.concat(after, F.array_join(F.slice(run, own + 2, F.lit(fanout)), "")).alias("right"),
        )

    return F.transform("slots", step)


def tree_slots(nodes: DataFrame, fanout: int) -> DataFrame:
    """Trees over ``nodes`` in groups of places, with what lies above each group.

    ``nodes`` has ``tree``, ``place``, ``digest`` and ``size``, the number
    of places in the tree. Returns ``in_tree``, ``in_group``, the group's
    ``slots``, the path ``above`` its top, and the tree's ``summit``.
    """
    width = fanout**LEVELS
    groups = _slot_arrays(nodes, fanout)
    own = groups.select(F.col("tree").alias("in_tree"), F.col("group").alias("in_group"), "slots", "top")
    nothing = F.array().cast(PATH)
    rest = groups.where(F.col("size") > width)
    if rest.isEmpty():
        return own.select("in_tree", "in_group", "slots", nothing.alias("above"), F.col("top").alias("summit"))
    size = F.ceil(F.col("size") / width)
    tops = rest.select("tree", F.col("group").alias("place"), F.col("top").alias("digest"), size.alias("size"))
    higher = stored(with_paths(tops, tree_slots(tops, fanout), fanout), "merkle-paths")
    joined = own.join(higher, (F.col("in_tree") == F.col("tree")) & (F.col("in_group") == F.col("place")), "left")
    above, summit = F.coalesce("path", nothing), F.coalesce("summit", "top")
    return stored(joined.select("in_tree", "in_group", "slots", above.alias("above"), summit.alias("summit")), "merkle-groups")


def with_paths(nodes: DataFrame, slots: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``path`` of siblings up to the ``summit`` of its tree."""
    group = F.call_function("div", "place", F.lit(fanout**LEVELS))
    joined = nodes.join(slots, (F.col("tree") == F.col("in_tree")) & (group == F.col("in_group")))
    return joined.select(*nodes.columns, F.concat(_steps(fanout), "above").alias("path"), "summit")


def _numbered(names: DataFrame) -> DataFrame:
    """Add ``place``, the rank of each ``tree`` name, without one task sorting them all."""
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(names.repartitionByRange(parts, "tree").withColumn("part", F.spark_partition_id()), "sources")
    starts = dealt.groupBy("part").count().select(F.col("part").alias("of"), _running(F.col("count"), "part").alias("start"))
    placed = dealt.withColumn("rank", _running(F.lit(1), "tree", "part")).join(F.broadcast(starts), F.col("part") == F.col("of"))
    return placed.select(*names.columns, (F.col("start") + F.col("rank")).alias("place"))


def manifest(docs: DataFrame, fanout: int = 3, also: dict[str, Column] | None = None) -> DataFrame:
    """Merkle tree over a documents table: one row per document with its proof.

    Within a source, documents stand in order of ``doc_id``; runs of
    ``fanout`` neighbours are hashed level by level until one digest, the
    ``subroot``, is left. The subroots in order of source name (null first)
    are hashed likewise into ``root``.

    Returns ``doc_id``, ``source``, ``leaf``, ``path``, ``subroot``,
    ``root`` and the columns computed by ``also``. ``path`` has one step
    for each level up to the root: the digests ``left`` and ``right`` of
    the node in its run. ``recomputed_root`` follows it.

    Equal rows are one leaf, and each gets its own row in the result. Rows
    that share source and id but differ stand behind each other, in order
    of their digests, and fall into the same run. Rows without an id come
    first, in an order given by their digests. An empty table gives an
    empty result. Columns beside ``FIELDS`` are not part of the leaf.
    """
    leaf = leaf_digest()
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    extra = F.struct(*[column.alias(name) for name, column in (also or {"none": F.lit(None).cast("string")}).items()])
    ids = docs.select("doc_id", "source", tree.alias("tree"), leaf.alias("digest"), extra.alias("also"))
    negative = F.xxhash64("digest").bitwiseOR(F.lit(-(1 << 63)))
    ids = ids.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), negative))
    leaves = stored(with_places(stored(ids, "leaves")), "placed-leaves")
    slots = tree_slots(leaves, fanout)
    subroots = slots.where("in_group = 0").select(F.col("in_tree").alias("tree"), F.col("summit").alias("digest"))
    sources = _numbered(subroots)
    sources = sources.select(F.col("tree").alias("name"), F.lit("").alias("tree"), "place", "digest", F.lit(sources.count()).cast("long").alias("size"))
    top = with_paths(sources, tree_slots(sources, fanout), fanout)
    top = stored(top.select("name", F.col("path").alias("from_source"), F.col("summit").alias("root")), "source-paths")
    found = with_paths(leaves.join(top, F.col("tree") == F.col("name")), slots, fanout)
    path = F.concat("path", "from_source").alias("path")
    added = [F.col(f"also.`{name}`") for name in also or {}]
    return found.select("doc_id", "source", F.col("digest").alias("leaf"), path, F.col("summit").alias("subroot"), "root", *added)


def recomputed_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
