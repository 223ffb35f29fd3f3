"""Near-duplicate embeddings: all pairs above a cosine, by dual cover trees.

Unit vectors are compared by distance, which the cosine fixes. A cover tree
nests balls of halving radius; two trees are walked together, and a pair of
balls is left out when their centres are further apart than both radii and
the threshold allow. No pair is missed, and no list of pairs is made: each
vector gets its number of links, and each group of linked vectors one root.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.components import connected_components
from playerpulse.llm.store import stored

LEAF = 48


@dataclass
class Ball:
    """A node of the tree: its vectors, centre, covering radius and children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Ball]


def cover_tree(vectors: np.ndarray, rows: np.ndarray, radius: float, smallest: float) -> Ball:
    """Tree over ``vectors[rows]``; balls of radius ``smallest`` are leaves."""
    center = vectors[rows[0]]
    reach = float(np.sqrt(np.maximum(0, 2 - 2 * vectors[rows] @ center).max()))
    children: list[Ball] = []
    if len(rows) > LEAF and reach > smallest:
        radius = min(radius, reach) / 2
        rest = rows
        while len(rest):
            near = vectors[rest] @ vectors[rest[0]] >= 1 - radius**2 / 2
            near[0] = True
            children.append(cover_tree(vectors, rest[near], radius, smallest))
            rest = rest[~near]
    return Ball(rows, center, reach, children)


class Links:
    """Number of links and root of each vector, gathered leaf pair by leaf pair."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, cosine: float) -> None:
        self.vectors, self.copies, self.cosine = vectors, copies, cosine
        self.count = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))

    def compare(self, left: np.ndarray, right: np.ndarray, same: bool) -> None:
        """Link the near vectors of two leaves, or of one with itself."""
        for at in range(0, len(left), 512):
            part = left[at : at + 512]
            near = self.vectors[part] @ self.vectors[right].T >= self.cosine
            if same:
                near[np.arange(len(part)), at + np.arange(len(part))] = False
            self.count[part] += near @ self.copies[right]
            if not same:
                self.count[right] += self.copies[part] @ near
            for row in np.flatnonzero(near.any(axis=1)):
                roots = np.unique(np.append(self.root[right[near[row]]], self.root[part[row]]))
                if len(roots) > 1:
                    self.root[np.isin(self.root, roots)] = roots[0]

    def walk(self, left: Ball, right: Ball) -> None:
        """Visit all pairs of leaves that can hold a link."""
        far = float(np.sqrt(2 - 2 * self.cosine)) + 1e-6
        waiting = [(left, right)]
        while waiting:
            a, b = waiting.pop()
            if not a.children and not b.children:
                self.compare(a.rows, b.rows, a is b)
                continue
            lefts, rights = a.children or [a], b.children or [b]
            centers = np.stack([ball.center for ball in rights])
            radii = np.array([ball.radius for ball in rights])
            for number, one in enumerate(lefts):
                first = number if a is b else 0  # a ball meets itself and those after it
                apart = np.sqrt(np.maximum(0, 2 - 2 * centers[first:] @ one.center))
                close = np.flatnonzero(apart <= far + one.radius + radii[first:])
                waiting += [(one, rights[first + i]) for i in close]


def near_vector_classes(vectors: DataFrame, cosine: float = 0.98, block: int = 8192) -> DataFrame:
    """Links and classes of vectors of the same label with at least ``cosine``.

    Returns one row per row of ``vectors`` (``vec_id``, ``embedding``,
    ``label``): ``n_links``, the number of other rows linked directly;
    ``component_id``, the smallest id reachable; ``kept``, whether that is its
    own. Rows without a label, and vectors that are null, empty, zero or hold
    a null or non-finite component, link with nothing. Equal vectors are
    folded to one before any comparison. A label's vectors are dealt into
    blocks of about ``block`` by hash, and each pair of blocks is one task,
    so a label of any size is split. Vectors of different lengths are not
    compared. A row without an id links and counts like any other, takes the
    smallest id of its class, and is never kept. An empty table gives an empty
    result.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", finite) & F.exists("v", lambda x: x != 0)
    rows = stored(whole.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    folded = rows.where("usable").groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    # Written with its numbers, so every later read finds the same ones.
    folded = stored(folded.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sizes = folded.groupBy("label", F.size("v").alias("width")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = folded.withColumn("width", F.size("v")).join(stored(sizes, "block-counts"), ["label", "width"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = dealt.select(
        "label", "width", "node", "copies", "v", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        units = np.stack(group["v"].to_numpy())
        units /= np.abs(units).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        nodes = group["node"].to_numpy()
        links = Links(units, group["copies"].to_numpy(), cosine)
        smallest = 1.5 * float(np.sqrt(2 - 2 * cosine))  # a tight group stays one leaf
        low, high = group["low"].iat[0], group["high"].iat[0]
        sides = [np.flatnonzero(group["own"].to_numpy() == side) for side in sorted({low, high})]
        trees = [cover_tree(units, side, 2.0, smallest) for side in sides if len(side)]
        if len(trees) == len(sides):
            links.walk(trees[0], trees[-1])
        return pd.DataFrame({"node": nodes, "links": links.count, "root": nodes[links.root]})

    found = stored(pairs.groupBy("label", "width", "low", "high").applyInPandas(run, "node long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    first = roots.join(folded.select("node", "id"), "node").groupBy(F.col("root").alias("of")).agg(F.min("id").alias("first"))
    named = roots.join(stored(first, "class-names"), F.col("root") == F.col("of")).select("node", "first")
    counted = found.groupBy("node").agg(F.sum("links").alias("links")).join(named, "node", "left")
    classes = folded.join(counted, "node").select(
        F.col("label").alias("of_label"), F.col("v").alias("of_v"), F.coalesce("first", "id").alias("class_id"),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
    )
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("v") == F.col("of_v"))
    result = rows.join(stored(classes, "classes"), same, "left")
    component = F.coalesce("class_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
