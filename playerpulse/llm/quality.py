"""Quality rules: fixed limits and a classifier over hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each kind of n-gram (words, pairs of words, runs of four characters) has so many hashed features.
BUCKETS = 1 << 15
FEATURES = 3 * BUCKETS
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\v\f"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - window + 1, np.uint64)
    for at in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measures(text: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    in_words = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        len(in_words.decode("utf-8")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _spread(values: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of one kind from 64-bit sums, by their highest product bits."""
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64) + kind * BUCKETS


def ngrams(text: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of a text's words, pairs of neighbouring words and runs of four characters."""
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x100000001B3) + single[1:]
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = letters[:0]
    if len(letters) > 3:  # a character has at most 21 bits, so three fit and the fourth is mixed in
        runs = (letters[:-3] | letters[1:-2] << np.uint64(21) | letters[2:-1] << np.uint64(42)) + letters[3:] * np.uint64(0x100000001B3)
    return _spread(single, 0), _spread(pairs, 1), _spread(runs, 2)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the calibration of their sum."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, text: str, words: list[bytes]) -> float:
        """Calibrated probability that a text is of good quality."""
        raw = sum(float(self.weights[part].mean()) for part in ngrams(text, words) if len(part))
        return float(1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50))))


def train(texts: list[str], good: list[int], steps: int = 60) -> QualityModel | None:
    """Logistic regression on three quarters of the rows, calibrated on the rest.

    Returns None where either part lacks one of the two classes.
    """
    labels = np.array(good, float)
    rows, columns, values = [], [], []
    for row, text in enumerate(texts):
        for part in ngrams(text, text.encode("utf-8").split()):
            found, counts = np.unique(part, return_counts=True)
            rows.append(np.full(len(found), row))
            columns.append(found)
            values.append(counts / max(len(part), 1))
    fit = np.arange(len(texts)) % 4 > 0
    if len({*labels[fit]}) < 2 or len({*labels[~fit]}) < 2:
        return None
    row, column, value = map(np.concatenate, (rows, columns, values))
    value = value / np.sqrt(np.bincount(column, value**2, FEATURES) / len(texts))[column]
    scale = np.zeros(FEATURES)
    raw_value = np.concatenate(values)
    scale[column] = value / raw_value
    weights, bias, speed = np.zeros(FEATURES), 0.0, np.zeros(FEATURES)
    share = np.where(labels > 0, 0.5 / labels[fit].mean(), 0.5 / (1 - labels[fit].mean())) * fit
    for _ in range(steps):
        logits = np.bincount(row, value * weights[column], len(texts)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        slope = np.bincount(column, value * error[row], FEATURES) / fit.sum() + 1e-4 * weights
        speed = 0.9 * speed - 0.01 * slope
        weights, bias = weights + speed, bias - 0.1 * error.sum() / fit.sum()
    raw = np.bincount(row, value * weights[column], len(texts))[~fit]
    held = labels[~fit]
    a, b = 1.0, bias
    spread = max(float(raw.std()), 1e-9)
    for _ in range(2000):  # Platt scaling on the held rows
        error = 1 / (1 + np.exp(-np.clip(a * raw + b, -50, 50))) - (held * (held.sum() + 1) + 1 - held) / (
            held.sum() * held + (1 - held) * (len(held) - held.sum()) + 2
        )
        a, b = a - (error * raw).mean() / spread**2, b - error.mean()
    return QualityModel((weights * scale).astype(np.float32), a, b)


def trained_model(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> QualityModel | None:
    """A model trained on at most ``rows`` labelled documents, chosen by hash.

    A document with conflicting labels counts as bad; null labels are left out.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "good").collect()
    return train([row.text or "" for row in found], [int(row.good > 0) for row in found])


def verdict(text: Column, model: QualityModel | None, spark, least: float = 0.1) -> Column:
    """Struct of the measures, ``base_failed`` and ``kept`` for a text column.

    A text fails the fixed limits with fewer than 20 words or with over 30 %
    of its words in repeated 8-word windows. One that passes is kept if its
    calibrated probability of being good is at least ``least``. Null is read
    as the empty text. Without a model only the limits decide.
    """
    shared = spark.sparkContext.broadcast(model)
    fields = ", ".join(f"{name} long" for name in MEASURES)

    @F.pandas_udf(f"{fields}, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            raw = (value or "").encode("utf-8")
            words = raw.split()
            values = measures(raw, words)
            failed = len(words) < 20 or 100 * values[-1] > 30 * len(words)
            kept = not failed and (shared.value is None or shared.value.probability(value or "", words) >= least)
            rows.append((*values, failed, kept))
        return pd.DataFrame(rows, columns=[*MEASURES, "base_failed", "kept"])

    return judge(text)


def quality_rules(docs: DataFrame, labels: DataFrame, rows: int = 3000, least: float = 0.1) -> DataFrame:
    """Measures and verdict of every document, one row for each row of ``docs``.

    See ``verdict`` for the rules and null texts. Null ids and repeated rows
    are kept, an empty table gives an empty result, other columns are ignored.
    """
    judged = verdict(F.col("text"), trained_model(docs, labels, rows), docs.sparkSession, least)
    return docs.select("doc_id", judged.alias("verdict")).select("doc_id", "verdict.*")
