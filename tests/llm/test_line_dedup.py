"""Removal of shared lines against a direct count over all documents."""

import random

from playerpulse.llm.line_dedup import LineRuns, drop_common_lines, line_keys

SPACE = " \t\n\r\x0b\x0c"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def slow(rows):
    holders = {}
    for number, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), {})[number] = doc_id
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            ids = holders.get(key(line), {}).values()
            newest = max((i for i in ids if i is not None), default=None)
            if len(ids) < 3 or doc_id is None or doc_id == newest:
                kept.append(line)
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def answer(docs, **options):
    found = drop_common_lines(docs, **options)
    return sorted(map(tuple, found.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)


def test_lines_match_a_direct_count(documents):
    rng = random.Random(5)
    lines = [f"Shared line number {n:02d} of a site" for n in range(30)]
    lines += ["é" * 19, "é" * 20, "É" * 20, "É" * 20 + " ", "short", "", "  ", "x" * 20 + "\r", " " + "y" * 20]
    vary = lambda line: rng.choice([line, line.upper() if line.isascii() else line, f" \t{line}\x0b "])
    rows = [(i, "\n".join(vary(rng.choice(lines)) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, "\n".join([lines[0]] * 5)), (None, lines[0]), (None, lines[1] + "\nown")]
    rows += [rows[3], rows[3], (7, "another text of document seven\n" + lines[2])]
    rng.shuffle(rows)
    for batches in (1, 6):
        assert answer(documents(rows), batches=batches, fanout=2) == sorted(slow(rows), key=str)


def test_a_line_goes_only_from_the_third_document_on(documents):
    line = "exactly the same words"
    assert [r[3] for r in answer(documents([(1, line), (2, line)]))] == [0, 0]
    assert [r[3] for r in answer(documents([(1, line), (2, line), (9, line + "\n" + line)]))] == [1, 1, 0]


def test_very_long_text_and_empty_table(documents):
    rows = [(i, "\n".join(f"{n} times around the whole world" for n in range(i, 30_000))) for i in range(3)]
    assert answer(documents(rows)) == sorted(slow(rows), key=str)
    found = drop_common_lines(documents([]))
    assert found.count() == 0 and found.columns[-3:] == ["text", "n_lines", "n_dropped"]


def test_runs_hold_each_key_once_and_merge_by_level(spark, documents):
    runs, line = LineRuns(spark, fanout=2), "the line number {} of this document"
    for batch in range(5):
        keys = line_keys(documents([(batch, "\n".join(line.format(n) for n in range(batch, batch + 4)))]))
        assert runs.add(keys).count() == (3 if batch else 0)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = [tuple(row)[:2] for run in runs.runs() for row in run.collect()]
    assert len(held) == len(set(held)) == 8
