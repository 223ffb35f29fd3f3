"""Removal of repeated strings against a direct count of all strings."""

import random
from collections import Counter
from hashlib import sha256

from playerpulse.llm.repeats import remove_repeats


def slow(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    for doc_id, text in texts:
        gone = set()
        for p in range(len(text) - length + 1):
            if seen[text[p : p + length]] > 1:
                gone.update(range(p, p + length))
        spans = sum(p in gone and p - 1 not in gone for p in range(len(text)))
        left = bytes(b for p, b in enumerate(text) if p not in gone)
        yield doc_id, len(text), len(gone), spans, sha256(left).hexdigest()


def test_removed_bytes_match_brute_force(documents):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choices("abcdefé ", k=n))
    shared, long = make(60), make(300)
    texts = [make(200) for _ in range(10)]
    texts += [make(rng.randrange(40)) + shared[a : a + 45] + make(rng.randrange(40)) for a in (0, 3, 7, 15, 0, 9)]
    texts += [long, long[:150] + "!" + long[150:], long[20:], long, long, make(30) + long[100:139], make(9) + long[100:141]]
    texts += ["ab" * 50, "xyz" * 14, "q" * 40, "q" * 39, "r" * 41, None, "", "short", shared + make(10) + shared]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, "s" * 50)]
    found = remove_repeats(documents(rows), length=40).collect()
    got = sorted((tuple(r)[:5] for r in found), key=str)
    assert got == sorted(slow(rows, 40), key=str)
    assert remove_repeats(documents([]), length=40).count() == 0
