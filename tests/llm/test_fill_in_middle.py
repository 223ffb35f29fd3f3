"""Fill-in-the-middle texts against regular expressions and exact round trips."""

import random
import re
from hashlib import sha256

from playerpulse.llm.fill_in_middle import fill_in_middle

hexed = lambda text: sha256(text.encode()).hexdigest()


def slow(doc_id, text, percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = hexed(f"7:{'' if doc_id is None else doc_id}")
    h = [int(draw[i * 8 : i * 8 + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text, hexed(text), hexed(text)
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < spm_percent:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(lines), form, len(prefix), len(middle), output, hexed(output), hexed(text)


def test_texts_match_a_plain_cut_and_are_restored(documents):
    rng = random.Random(6)
    parts = ["é word", "\n", "\n\n", "<", "<S", "P>", "text\r\n", "\u2028", "😀 line\n", "<M"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(12)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "a <S> b\n"), (203, "\n"), (None, "x\ny\n"), (5, "x\ny\n"), (5, "x\ny\n")]
    rows += [(-7, "line\n" * 100_000)]
    for options in ({}, {"percent": 40, "spm_percent": 10}):
        found = [tuple(row) for row in fill_in_middle(documents(rows), **options).collect()]
        assert sorted(found, key=str) == sorted((slow(*row, **options) for row in rows), key=str)


def test_empty_table(documents):
    assert fill_in_middle(documents([])).count() == 0
