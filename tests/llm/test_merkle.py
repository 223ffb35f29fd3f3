"""The Merkle manifest against a tree built in plain Python."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playerpulse.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, digest string"
H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return H(*values)


def climb(nodes, fanout):
    """Root, and the siblings of each node in the order they are met."""
    nodes, paths = [(digest, [i]) for i, digest in enumerate(nodes)], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at, (_, members) in enumerate(run):
                for member in members:
                    paths[member] += [digest for i, (digest, _) in enumerate(run) if i != at]
        nodes = [(H(*[d for d, _ in run]), [m for _, members in run for m in members]) for run in runs]
    return nodes[0][0], paths


def slow(rows, fanout):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == source), key=lambda r: r[0]) for source in sources]
    trees = [climb([leaf(r) for r in group], fanout) for group in groups]
    root, above = climb([tree[0] for tree in trees], fanout)
    for group, (subroot, paths), rest in zip(groups, trees, above):
        for row, path in zip(group, paths):
            yield row[0], leaf(row), subroot, root, H(*path, *rest)


def answer(spark, rows, fanout=3, text=None):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    changed = merkle.leaf_digest(text=F.replace("text", F.lit("\n"), F.lit("")))
    found = merkle.manifest(docs, fanout, also={"changed": changed})
    digests = [merkle.siblings_digest(F.col("path")), *(merkle.recomputed_root(F.col(c), F.col("path")) for c in ("leaf", "changed"))]
    return [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", *digests).collect()]


@pytest.mark.parametrize("levels, fanout", [(5, 3), (2, 2)])
def test_proofs_match_a_tree_built_in_memory(spark, monkeypatch, levels, fanout):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(8)
    ids = rng.sample(range(-500, 300_000), 700) + [-(1 << 63) + 1, (1 << 63) - 1, 63, 64, 4096 * 64]
    sources = [None, "", "a", "B", "é", "😀"] + ["hot"] * 12 + [f"site{i}" for i in range(9)]
    texts = [None, "", "one\ntwo", "é\n", "plain"]
    rows = [(i, rng.choice(texts), rng.choice(["en", None]), rng.choice(sources), rng.choice([None, 3])) for i in set(ids)]
    rows.append((1_000_000, "alone", "en", "a source of one document", 5))
    found = answer(spark, rows, fanout)
    assert sorted(r[:5] for r in found) == sorted(slow(rows, fanout))
    breaks = {r[0] for r in rows if "\n" in (r[1] or "")}
    assert all(r[5] == r[3] and (r[6] == r[3]) == (r[0] not in breaks) for r in found)


def test_one_document_repeats_null_ids_and_empty_table(spark):
    one = (5, "text", "en", "web", 4)
    assert answer(spark, [one]) == [(5, leaf(one), leaf(one), leaf(one), H(), leaf(one), leaf(one))]
    assert answer(spark, [one, one]) == 2 * answer(spark, [one])
    odd = [one, one, (5, "other", "en", "web", 5), (5, "third", None, "web", 5), (None, "a", "en", "web", 1), (None, None, None, "web", None), (8, "", "", None, 0)]
    found = answer(spark, odd)
    assert len(found) == 7 and {r[3] for r in found} == {r[5] for r in found} and len({r[3] for r in found}) == 1
    assert answer(spark, []) == []
