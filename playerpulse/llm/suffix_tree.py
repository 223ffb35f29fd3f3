"""Language-model scores from a probabilistic suffix tree over words.

The tree holds contexts of up to ``depth`` words. A context, and each word
listed after it, must be seen ``least`` times in training; a context stays if
the words that follow it differ enough from those that follow its suffix.

All contexts that end with one word form a branch of the tree. Every token is
sent once, in packed form, to the branch of the word before it. There the
sequences are counted, the branch is grown, and the texts' tokens get their
chances, so neither sequences nor the tree are ever tables of their own. The
branch of a very common word is divided by the word before; each division gets
the counts of all words that follow the common one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.store import stored

PART_CHARACTERS = 4_000_000
#: Stands before the first word of each text; it is a context and never predicted.
START = 0x5851F42D4C957F2D
#: Bits that tell which of the less common words training texts hold more than once; a shared bit costs only space.
SLOTS = 1 << 27
#: Tokens of a branch that are handled together.
TOGETHER = 500_000
#: What a branch adds to a text's score is rounded to one part in so many, as short numbers pack well.
ROUNDING = 1 << 20
TEXT = "doc_id: long, held_out: boolean, n_tokens: long, known: long, base: double"
ARROW_TEXT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64())])


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted values, and whether they are there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return place, sorted_values[place] == wanted


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and the number of every key among these."""
    order = np.argsort(keys)
    new = np.r_[True, np.diff(keys[order]) != 0][: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _packed(rows: list[np.ndarray]) -> bytes:
    """Compressed rows of 32-bit integers, mostly small ones."""
    planes = np.ascontiguousarray(np.array(rows, "<i4").reshape(-1).view(np.uint8).reshape(-1, 4).T)
    return planes.size.to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.array(np.frombuffer(raw, np.uint8).reshape(4, -1).T, order="C").view("<i4").reshape(rows, -1)


def _side_by_side(blocks: list[bytes], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """All packed ``blocks`` next to each other, and where they end, after a 0.

    Takes the blocks out of their list one by one, so none is held twice.
    """
    ends = np.cumsum([0, *(int.from_bytes(block[:8], "little") // (4 * rows) for block in blocks)])
    joined = np.empty((rows, ends[-1]), np.int32)
    blocks.reverse()
    for begin, end in zip(ends, ends[1:]):
        joined[:, begin:end] = _unpacked(blocks.pop(), rows)
    return joined, ends


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in ten, by its id's checksum."""
    return crc32(("" if doc_id is None else str(doc_id)).encode("utf-8")) % 10 == 0


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text between START and an end, and their texts."""
    words = [(text or "").encode("utf-8").lower().split() + [b""] for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = [word for one in words for word in one]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat)).view(np.int64)
    return np.insert(hashes, np.cumsum(sizes) - sizes, START), np.repeat(np.arange(len(sizes)), sizes + 1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, int]]:
    """Ids and texts in parts of a bounded size, training texts first, and the number of these."""
    rows, size = [], 0

    def part() -> tuple[list, list, int]:
        rows.sort(key=lambda row: row[0])
        return [row[1] for row in rows], [row[2] for row in rows], sum(not row[0] for row in rows)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            rows.append((held_out(doc_id), doc_id, text.as_py()))
            size += len(rows[-1][2] or "")
            if size > PART_CHARACTERS:
                yield part()
                rows, size = [], 0
    if rows:
        yield part()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts, training in _parts(batches):
        if training:
            word, n = np.unique(tokens(texts[:training])[0], return_counts=True)
            yield pa.record_batch({"word": word, "n": n.astype(np.int64)})


class Dealer:
    """Numbers the common words and finds the branch of every token."""

    def __init__(self, word: np.ndarray, n: np.ndarray, again: np.ndarray, branches: int, n_train: int) -> None:
        order = np.argsort(word)
        self.words, self.again, self.branches = word[order], again, branches
        rank = np.argsort(np.argsort(-n[order], kind="stable"))
        self.codes = (rank + 1).astype(np.int32)  # 0 stands for no word
        self.n = np.r_[0, np.sort(n)[::-1], 1]
        #: Stands for any word that training texts hold only once; no sequence with it comes again.
        self.once = len(self.n) - 1
        self.ways = np.minimum(branches, 1 + self.n * branches // max(1, n_train))

    def codes_of(self, words: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each word, and the words numbered after the common ones."""
        first, which = _groups(words)
        distinct = words[first]
        place, there = _find(self.words, distinct)
        codes = len(self.n) - 1 + np.cumsum(~there)
        codes[there] = self.codes[place[there]]
        slot = distinct & (SLOTS - 1)
        once = ~there & (self.again[slot >> 3] >> (slot & 7) & 1 == 0)
        return np.where(once[which] & trained, self.once, codes[which]), distinct[~there]

    def ways_of(self, codes: np.ndarray) -> np.ndarray:
        """Into how many divisions the branches of words are cut."""
        return np.where(codes < len(self.n), self.ways[np.minimum(codes, len(self.n) - 1)], 1)

    def first_branch(self, words: np.ndarray) -> np.ndarray:
        return (words.view(np.uint64) % np.uint64(self.branches)).astype(np.int64)

    def deal(self, words: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Branch of each token at ``at``, by the word before it and, if that is common, the one before."""
        # Nothing stands before START, so its followers may go to any division.
        further = np.where(words[at - 1] == START, words[at], words[at - 2]).view(np.uint64)
        division = further // np.uint64(self.branches) % self.ways_of(codes[at - 1]).astype(np.uint64)
        return (self.first_branch(words[at - 1]) + division.astype(np.int64)) % self.branches


def _pack(dealer: Dealer, depth: int, part: int, ids: list, texts: list, training: int, whole: float) -> pa.RecordBatch:
    """One row for each branch that tokens of these texts go to, and one with the texts' own figures."""
    words, text = tokens(texts)
    codes, rare = dealer.codes_of(words, text < training)
    place = np.arange(len(words)) - np.searchsorted(text, text)
    at = np.flatnonzero(place > 0)
    grams = [text[at], codes[at], *(np.where(place[at] >= back, codes[at - back], 0) for back in range(1, depth + 1))]
    branch = dealer.deal(words, codes, at)
    order = np.argsort(branch.astype(np.min_scalar_type(dealer.branches)), kind="stable")
    grams = np.array(grams, np.int32)[:, order]
    ends = np.searchsorted(branch[order], np.arange(dealer.branches + 1))

    # Counts of what follows each divided word, for all its divisions.
    divided = at[(text[at] < training) & (dealer.ways_of(codes[at - 1]) > 1)]
    first, which = _groups(codes[divided - 1] << 32 | codes[divided])
    n = np.bincount(which, minlength=len(first))
    ways = dealer.ways_of(codes[divided[first] - 1])
    copy = np.repeat(np.arange(len(first)), ways)
    to = (dealer.first_branch(words[divided[first] - 1])[copy] + np.arange(len(copy)) - np.repeat(np.cumsum(ways) - ways, ways)) % dealer.branches
    copy = copy[np.argsort(to, kind="stable")]
    followers = np.array([codes[divided[first] - 1], codes[divided[first]], n], np.int32)[:, copy]
    follower_ends = np.searchsorted(np.sort(to), np.arange(dealer.branches + 1))

    rows = []
    for number in range(dealer.branches):
        own = grams[:, ends[number] : ends[number + 1]].copy()
        more = followers[:, follower_ends[number] : follower_ends[number + 1]].copy()
        if own.size or more.size:
            own[0] = np.diff(own[0], prepend=0)
            held = np.unique(np.r_[own[1:][own[1:] >= len(dealer.n)], more[:2][more[:2] >= len(dealer.n)]])
            for block in (own[1:], more[:2]):
                block[block >= len(dealer.n)] = len(dealer.n) + np.searchsorted(held, block[block >= len(dealer.n)])
            rows.append((number, _packed(own), _packed(more), rare[held - len(dealer.n)].tobytes(), None))
    known = np.where(codes[at] < len(dealer.n), dealer.n[np.minimum(codes[at], len(dealer.n) - 1)], 0)
    sums = [np.bincount(text[at], weights, len(ids)) for weights in (None, known > 0, np.log10((known + 0.1) / whole))]
    figures = zip(ids, np.arange(len(ids)) >= training, sums[0].tolist(), sums[1].astype(int).tolist(), sums[2].tolist())
    rows.append((part % dealer.branches, None, None, None, [dict(zip(ARROW_TEXT.names, map(_plain, row))) for row in figures]))
    branch, own, more, held, figures = zip(*rows)
    return pa.record_batch({
        "branch": pa.array(branch, pa.int32()), "part": pa.array([part] * len(rows), pa.int64()), "training": pa.array([training] * len(rows), pa.int32()),
        "grams": pa.array(own, pa.binary()), "followers": pa.array(more, pa.binary()), "rare": pa.array(held, pa.binary()),
        "texts": pa.array(figures, pa.list_(ARROW_TEXT)),
    })


def _plain(value):
    return value.item() if isinstance(value, np.generic) else value


def _grow(context: np.ndarray, word: np.ndarray, n: np.ndarray, expected: np.ndarray, least: int, divergence: float) -> np.ndarray:
    """Chance of each token after its context, given its chance after the context's suffix.

    A context that stays gives its listed words their counts and spreads the
    rest, with one more count, as its suffix does.
    """
    first, which = _groups(context << 32 | word)
    n, context, expected = np.bincount(which, n), context[first], expected[first]
    total = np.bincount(context, n)
    listed = n >= least
    sums = lambda values: np.bincount(context[listed], values[listed], len(total))
    seen, likely = sums(n), sums(expected)
    gain = sums(n * np.log(np.maximum(n, 1) / expected))
    size = np.maximum(total, 1)
    share = seen / size
    rest = np.maximum(1 - share, 1e-12)
    gain = gain / size - share * np.log(size) + rest * np.log(rest / np.maximum(1 - likely, 1e-12))
    stays = (seen > 0) & (gain >= divergence)
    spread = (total - seen + 1) / (total + 1)
    own = np.where(listed, n, 0) / (total[context] + 1) + spread[context] * expected
    return np.where(stays[context], own, expected)[which]


def _chances(
    grams: np.ndarray, trained: np.ndarray, followers: np.ndarray, base: np.ndarray, once: int, least: int, divergence: float
) -> np.ndarray:
    """Chance of every token of a branch; ``grams`` has the tokens, then the words before them, nearest first."""
    # Words seen once are all different.
    followers = np.repeat(followers, np.where(followers[1] == once, followers[2], 1), axis=1)
    followers[2, followers[1] == once] = 1
    alone = len(base)
    for block in (grams, followers[:2]):
        block[block == once] = alone + np.arange(np.count_nonzero(block == once))
        alone = max(alone, block.max(initial=0) + 1)
    base = np.r_[base, np.full(alone - len(base), base[once])]
    word, size = grams[0].astype(np.int64), grams.shape[1]
    # The words after a divided context are counted from ``followers``, which has them all.
    _, context = _groups(np.r_[grams[1], followers[0]])
    n = np.r_[trained & ~np.isin(grams[1], followers[0]), followers[2]]
    both = np.r_[word, followers[1]]
    chance = _grow(context, both, n, base[both], least, divergence)[:size]
    context, open_ = context[:size], np.arange(size)
    for before in grams[2:]:
        # A longer context is seen no more often than its suffix.
        keep = (np.bincount(context, trained[open_])[context] >= least) & (before[open_] > 0)
        open_ = open_[keep]
        if not len(open_):
            break
        _, context = _groups(context[keep] << 32 | before[open_])
        chance[open_] = _grow(context, word[open_], trained[open_], chance[open_], least, divergence)
    return chance


def suffix_tree_scores(
    docs: DataFrame, depth: int = 3, least: int = 2, divergence: float = 0.02, common: float = 1e-7, branch_tokens: int = 2_000_000
) -> DataFrame:
    """Log10 probability of every text by word counts alone and by the suffix tree.

    A-Z are lower-cased; tokens are words without ASCII white space and one
    end for each text. Returns ``held_out`` (one document in ten, left out of
    training), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` from smoothed word counts, and ``score``
    from the tree. Null texts are empty; null ids and repeated rows are kept
    and scored alike; an empty table gives an empty result; other columns are
    ignored. Words are told apart by 64-bit hashes. Words that make up a share
    of ``common`` of the training tokens are known to every task, the counts
    of all others are joined; a branch has about ``branch_tokens`` tokens. The
    result is the same for any value of both.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    predicted = words.where(F.col("word") != START)
    n_train, n_words = predicted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = n_train + 0.1 * (n_words + 1)
    often = F.col("n") >= max(1.0, common * n_train)
    usual = words.where(often).toArrow()
    branches = 1 + n_train // branch_tokens
    slot = F.col("word").bitwiseAND(SLOTS - 1) + 1
    again = words.where(~often & (F.col("n") > 1)).groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for row in again.collect():
        bits[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    dealer = Dealer(usual["word"].to_numpy(), usual["n"].to_numpy(), bits.reshape(-1), branches, n_train)
    model = docs.sparkSession.sparkContext.broadcast(dealer)

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = model.value
        for _, texts, training in _parts(batches):
            found, text = tokens(texts)
            codes, _ = dealer.codes_of(found, text < training)
            at = np.flatnonzero((codes >= len(dealer.n)) & (found != START))
            pairs = np.unique(np.array([dealer.deal(found, codes, at), found[at]]), axis=1)
            yield pa.record_batch({"branch": pairs[0].astype(np.int32), "word": pairs[1]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, (ids, texts, training) in enumerate(_parts(batches)):
            yield _pack(model.value, depth, (TaskContext.get().partitionId() << 32) + number, ids, texts, training, whole)

    def score(packed: pa.Table, counts: pa.Table) -> pa.Table:
        figures = packed.filter(packed["texts"].is_valid()).select(["part", "texts"])
        rows = packed.filter(packed["grams"].is_valid()).select(["part", "training", "grams", "followers", "rare"]).to_pylist()
        known = len(model.value.n)
        # The rare words of all parts get common numbers.
        held = [np.frombuffer(row["rare"], np.int64) for row in rows]
        rare = np.unique(np.concatenate([np.zeros(0, np.int64), *held]))
        order = np.argsort(counts["word"].to_numpy())
        place, there = _find(counts["word"].to_numpy()[order], rare)
        rare_n = np.zeros(len(rare), np.int64)
        rare_n[there] = counts["n"].to_numpy()[order][place[there]]
        n = np.r_[model.value.n, rare_n]
        grams, ends = _side_by_side([row.pop("grams") for row in rows], depth + 2)
        followers, follower_ends = _side_by_side([row.pop("followers") for row in rows], 3)
        trained = np.empty(grams.shape[1], bool)
        for at, (row, own) in enumerate(zip(rows, held)):
            number = (known + np.searchsorted(rare, own)).astype(np.int32)
            part = grams[:, ends[at] : ends[at + 1]]
            for block in (part[1:], followers[:2, follower_ends[at] : follower_ends[at + 1]]):
                block[block >= known] = number[block[block >= known] - known]
            part[0] = np.cumsum(part[0])
            trained[ends[at] : ends[at + 1]] = part[0] < row["training"]
        text, word = grams[:2]
        base = (n + 0.1) / whole
        gain = np.zeros(len(text))
        shares = 1 + len(text) // TOGETHER
        for share in range(shares):  # contexts with different last words have nothing in common
            own = np.flatnonzero(grams[2] % shares == share)
            after = followers[:, followers[0] % shares == share]
            gain[own] = np.log10(_chances(grams[1:, own], trained[own], after, base, model.value.once, least, divergence) / base[word[own]])
        parts, gains, seen = [], [], []
        for row, begin, end in zip(rows, ends, ends[1:]):
            found, which = np.unique(text[begin:end], return_inverse=True)
            total = np.round(np.bincount(which, gain[begin:end]) * ROUNDING) / ROUNDING
            at = begin + np.flatnonzero((word[begin:end] >= known) & (n[word[begin:end]] > 0))
            parts.append(row["part"])
            gains.append(_packed([np.diff(found, prepend=0), *total.view("<i4").reshape(-1, 2).T]))
            seen.append(_packed([text[at], n[word[at]]]))
        scores = pa.table({"part": pa.array(parts, pa.int64()), "gains": pa.array(gains, pa.binary()), "seen": pa.array(seen, pa.binary())})
        return pa.concat_tables([figures, scores], promote_options="default").select(["part", "texts", "gains", "seen"])

    def add_up(part: pa.Table) -> pa.Table:
        texts = part["texts"].drop_null().combine_chunks().flatten()
        known, base = texts.field("known").to_numpy().copy(), texts.field("base").to_numpy().copy()
        gain = np.zeros(len(texts))
        for gains, seen in zip(part["gains"].drop_null().to_pylist(), part["seen"].drop_null().to_pylist()):
            text, *more = _unpacked(gains, 3)
            gain[np.cumsum(text)] += np.array(more).T.copy().view("<f8")[:, 0]
            text, n = _unpacked(seen, 2)
            np.add.at(known, text, 1)
            np.add.at(base, text, np.log10((n + 0.1) / 0.1))
        columns = [texts.field("doc_id"), texts.field("held_out"), texts.field("n_tokens"), pa.array(known), pa.array(base), pa.array(base + gain)]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    rare = texts.mapInArrow(list_rare, "branch int, word long").distinct().join(words.where(~often), "word")
    schema = "branch int, part long, training int, grams binary, followers binary, rare binary, texts array<struct<" + TEXT + ">>"
    packed = texts.mapInArrow(pack, schema).groupBy("branch").cogroup(rare.groupBy("branch"))
    scores = packed.applyInArrow(score, f"part long, texts array<struct<{TEXT}>>, gains binary, seen binary")
    scores = scores.groupBy("part").applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    scores = scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
    return stored(scores, "suffix-tree-scores")
