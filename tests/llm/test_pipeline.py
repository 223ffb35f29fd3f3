"""The whole pipeline, and its choice among near-duplicates, on odd rows."""

import random

import pytest

import corpus_pipeline
from playerpulse.llm import simhash
from playerpulse.session import run_folder


def test_one_row_of_each_class_stays(documents):
    rng = random.Random(9)
    one, two, three = (" ".join(rng.choices([f"w{i}" for i in range(400)], k=60)) for _ in range(3))
    rows = [(5, one), (5, two), (5, two), (None, one), (7, two), (None, three), (None, three), (8, ""), (9, None)]
    kept = simhash.first_of_each_class(documents(rows))
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id) == sorted([(5, one), (5, two), (8, "")])
    assert [r.text for r in kept.collect() if r.doc_id is None] == [three]
    assert kept.columns == documents([]).columns and simhash.first_of_each_class(documents([])).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_packs_every_kept_text_once(spark, empty):
    rng = random.Random(10)
    words = [f"{a}{b}" for a in ("river", "stone", "light", "cloud", "train") for b in ("", "s", "ing", "ed", "er", "like")]
    text = lambda: " ".join(rng.choice(words) for _ in range(120)) + "."
    good = [text() for _ in range(30)]
    secret = good[0] + " password = " + "Zk3vQ9xLp2Rt7WmB"  # made up for the test
    texts = good + [secret, None, "", "too short", "spam " * 90, good[3], good[3]]
    rows = [] if empty else [(i, t, "en", rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    if rows:
        rows += [(3, text(), None, "a", None), rows[4], (None, text(), "en", "b", 5)]
    folder = run_folder(spark, "pipeline-test")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [] if empty else [(i, int(i < 30), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert bool(packed) != empty
    if empty:
        return
    found = {r.doc_id for r in packed}
    assert len(found & set(range(30))) > 15 and not found & {31, 32, 33, 34}
    bins = {}
    for r in packed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
