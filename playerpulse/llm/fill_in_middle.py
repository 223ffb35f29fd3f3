"""Fill-in-the-middle training texts, arranged with a piece table.

A document is a list of pieces: ``(buffer, start, end)`` over its immutable
text or the buffer of sentinels. Cutting splits pieces, an arrangement
reorders them among the sentinels, and its inverse puts them back; the text
itself is copied only when the pieces are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Order of prefix (0), suffix (1) and middle (2) in each form.
ARRANGEMENTS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
#: An Arrow batch of results is sent on once its texts reach this many bytes.
BATCH_BYTES = 16 << 20

Piece = tuple[bytes, int, int]


def split_piece(piece: Piece, at: int) -> tuple[Piece, Piece]:
    """Cut a piece in two at a position of its buffer."""
    buffer, start, end = piece
    return (buffer, start, at), (buffer, at, end)


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, suffix and middle in the order of ``form``, each after its sentinel."""
    return [piece for part in ARRANGEMENTS[form] for piece in ((SENTINELS[part], 0, len(SENTINELS[part])), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text in their first order.

    No part holds a sentinel, so the first occurrence of each is its mark.
    """
    if form == "plain":
        return [(output, 0, len(output))]
    order = ARRANGEMENTS[form]
    marks = [output.index(SENTINELS[part]) for part in order] + [len(output)]
    parts = {part: (output, marks[i] + len(SENTINELS[part]), marks[i + 1]) for i, part in enumerate(order)}
    return [parts[0], parts[2], parts[1]]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that pieces stand for, fed piece by piece."""
    total = sha256()
    for buffer, start, end in pieces:
        total.update(memoryview(buffer)[start:end])
    return total.hexdigest()


def line_ends(text: bytes) -> list[int]:
    """Where each line of a text ends, its line feed included; starts with 0."""
    ends, at = [0], text.find(b"\n")
    while at >= 0:
        ends.append(at + 1)
        at = text.find(b"\n", at + 1)
    return ends if ends[-1] == len(text) else [*ends, len(text)]


def transform(doc_id: int | None, text: bytes, seed: int, percent: int, spm_percent: int) -> tuple[str, int, list[Piece], list[Piece]]:
    """Form, number of lines, pieces to write and the three parts of one text.

    The choices hang on a hash of seed and id alone, so a document is cut
    the same way in every run and on every machine.
    """
    ends = line_ends(text)
    n = len(ends) - 1
    whole = (text, 0, len(text))
    draw = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(draw[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or third % 100 >= percent or any(mark in text for mark in SENTINELS):
        return "plain", n, [whole], []
    low, high = sorted((first % (n + 1), second % (n + 1)))
    prefix, rest = split_piece(whole, ends[low])
    middle, suffix = split_piece(rest, ends[high])
    form = "spm" if fourth % 100 < spm_percent else "psm"
    parts = [prefix, suffix, middle]
    return form, n, arrange(parts, form), parts


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Rearrange texts so that a model learns to fill in a missing middle.

    Each text is cut between lines into prefix, middle and suffix, any of
    which may be empty. ``percent`` of the documents are rearranged, of
    these ``spm_percent`` with the suffix first. Empty texts and texts that
    hold a sentinel themselves stay plain.

    Returns one row per document: ``doc_id``, ``n`` (lines), ``form``
    (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output`` (the text to train on), ``output_sha256`` and
    ``restored_sha256``, the digest of the text rebuilt from ``output`` and
    ``form`` alone. A null text counts as empty. Documents without an id
    are all drawn alike; repeated rows give repeated results; other columns
    are ignored.
    """
    fields = {
        "doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
        "output": pa.string(), "output_sha256": pa.string(), "restored_sha256": pa.string(),
    }

    def chars(piece: Piece) -> int:
        buffer, start, end = piece
        return len(buffer[start:end].decode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(fields.items()))
        for batch in batches:
            rows, size = [], 0
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = (value.as_py() or "").encode()
                form, n, pieces, parts = transform(doc_id, text, seed, percent, spm_percent)
                output = b"".join(memoryview(buffer)[start:end] for buffer, start, end in pieces)
                sizes = (chars(parts[0]), chars(parts[2])) if parts else (None, None)
                rows.append((doc_id, n, form, *sizes, output.decode(), digest(pieces), digest(restore(output, form))))
                size += len(output)
                if size >= BATCH_BYTES:
                    yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    types = {pa.int64(): "long", pa.string(): "string"}
    result = ", ".join(f"{name} {types[kind]}" for name, kind in fields.items())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, result)
