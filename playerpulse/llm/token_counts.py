"""Token counts of whole texts, however long."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tokens import WordTokenizer, word_tokenizer

WHITE_SPACE = re.compile("[ \t\n\r\f\v]")


def _tokens(tokenizer: WordTokenizer, text: str, begin: int, end: int) -> list[tuple[int, int]]:
    """Start in the whole text, and id, of every token of ``text[begin:end]``."""
    found = tokenizer.library.encode(text[begin:end], add_special_tokens=False)
    return [(begin + start, token) for (start, _), token in zip(found.offsets, found.ids)]


def count_by_chunks(tokenizer: WordTokenizer, text: str, chunk: int = 16_384, overlap: int = 256) -> int:
    """Tokens of ``text``, encoded in overlapping chunks.

    Neighbouring chunks are spliced at a white-space character of their
    overlap after which both give the same tokens for a whole word. No
    token crosses white space, so what follows it is encoded there as in the
    whole text. If the overlap has no such place, as inside a very long
    word, it is doubled; if the whole chunk has none, the chunk is.
    """
    total = keep = begin = 0
    end = min(chunk, len(text))
    left = _tokens(tokenizer, text, begin, end)
    while end < len(text):
        splice, width = None, overlap
        while splice is None and width < end - begin:
            start, stop = end - width, min(end + chunk, len(text))
            right = _tokens(tokenizer, text, start, stop)
            splice = _common_boundary(text, left, right, max(start, keep), end)
            width *= 2
        if splice is None:
            end = min(2 * end - begin, len(text))
            left = _tokens(tokenizer, text, begin, end)
            continue
        total += sum(keep <= at < splice for at, _ in left)
        keep, begin, end, left = splice, start, stop, right
    return total + sum(at >= keep for at, _ in left)


def _common_boundary(text: str, left: list, right: list, begin: int, end: int) -> int | None:
    """First white space of ``text[begin:end]`` after which both sides agree on a word."""
    left = [token for token in left if token[0] >= begin]
    gaps = [match.start() for match in WHITE_SPACE.finditer(text, begin, end)]
    for gap, following in zip(gaps, gaps[1:]):
        word = [token for token in left if gap <= token[0] < following]
        if word and word == [token for token in right if gap <= token[0] < following]:
            return gap
    return None


def token_counts(docs: DataFrame, tokenizer_content: str, limit: int = 2048, chunk_from: int = 32_768) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    Texts longer than ``chunk_from`` characters are encoded in overlapping
    chunks, which bounds the encoder's memory; the count equals that of the
    whole text. ``tokenizer_content`` is the JSON of a tokenizer that drops
    white space. Special strings inside texts are read as the library does
    by default. Null and empty texts have no tokens; repeated rows and null
    ids are kept; an empty table gives an empty result; other columns are
    ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(content.value)
        for batch in batches:
            texts = [value.as_py() or "" for value in batch["text"]]
            sizes = [len(text.encode("utf-8")) for text in texts]
            whole = tokenizer.encode(text for text in texts if len(text) <= chunk_from)
            counts = [
                len(next(whole)) // 4 if len(text) <= chunk_from else count_by_chunks(tokenizer, text) for text in texts
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, "int64"), "n_tokens": pa.array(counts, "int64")})

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
