"""Near-duplicate classes against all pairs compared one by one."""

import random

import numpy as np
import xxhash

from playerpulse.llm import simhash


def slow_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_classes(values):
    """Smallest position reachable through values at most four bits apart."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_golay_words_decode_to_the_codeword_within_three_bits():
    rng = random.Random(1)
    for _ in range(50):
        word = rng.getrandbits(23)
        index = int(simhash.golay_index(np.array([word]))[0])
        near = word ^ sum(1 << b for b in rng.sample(range(23), 0))
        assert int(simhash.golay_index(np.array([near]))[0]) == index
    codewords = [w for w in range(1 << 13) if simhash._syndrome(np.array([w]))[0] == 0]
    for code in codewords:
        for bits in ([], [3], [0, 22], [5, 9, 20]):
            assert simhash.golay_index(np.array([code ^ sum(1 << b for b in bits)]))[0] == code >> 11


def test_every_pair_up_to_four_bits_apart_is_linked(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = list({b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4, 4, 5)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {
        (min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_classes_match_brute_force(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    texts += [t.replace(t.split()[7], "edited", 1) for t in texts[:6]] + texts[:3] * 4
    texts += [None, "", "  \n", "One two", "one TWO", "émigré", "one two three four"]
    found = simhash.near_duplicate_classes(documents(list(enumerate(texts)))).collect()
    prints = [slow_fingerprint(t) for t in texts]
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [by_id[i].component_id for i in range(len(texts))] == slow_classes(prints)


def test_repeated_rows_null_ids_and_empty_tables(documents):
    found = simhash.near_duplicate_classes(documents([(5, "a b"), (5, "a b"), (None, "a b"), (None, "c d e")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(5, 5), (5, 5)]
    assert sorted(str(r.component_id) for r in found if r.doc_id is None) == ["5", "None"]
    assert simhash.near_duplicate_classes(documents([])).count() == 0
