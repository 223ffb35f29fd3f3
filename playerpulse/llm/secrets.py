"""Secrets in texts: fixed patterns, and Markov models of random strings.

Everything is a DataFrame expression. Two character models, one of random
strings and one of ordinary identifiers, are trained as tables of
transition counts; a stretch of key characters is a secret when the first
explains it better by a clear log-likelihood ratio.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order of their spans; the last is the models' own.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern, the group whose length counts, and its least length.
PATTERNS = {"assign": (ASSIGNED, 2, 8), "access": ("AKIA[A-Z0-9]{12,}", 0, 16), "hex": ("[0-9a-f]{32,}", 0, 32)}
RUN = "[A-Za-z0-9+/_-]{16,}"
#: Words built like identifiers: numbers, capitals, and joined or camel-case words.
ORDINARY = "^([A-Z]?[a-z]+([A-Z][a-z]+)*|[A-Z]+|[0-9]+)([_/+-]+([A-Z]?[a-z]+([A-Z][a-z]+)*|[A-Z]+|[0-9]+))*$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (start, kind, end, value) of a pattern's matches, in code points.

    The pieces between the matches and the matches themselves add up to the
    text, which gives the positions.
    """
    fields = "array<struct<start:int,kind:int,end:int,value:string>>"
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["before"])
        end = start + F.length(one["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), one["value"].alias("value"))
        held = F.length(one["value"]) >= least
        return F.struct(end.alias("at"), F.when(held, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    matched = F.filter(found, lambda one: one["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(fields).alias("spans"))
    walked = F.aggregate(matched, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(fields))


def base_spans(text: Column) -> Column:
    """Spans found by the fixed patterns, by start and then by kind."""
    return F.array_sort(F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()]))


def transition_scores(docs: DataFrame, sample: int = 4000, strings: int = 4000) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of characters.

    Trained on labelled strings. The ordinary ones are the words of about
    ``sample`` documents, chosen by hash, that are built like identifiers
    (``ORDINARY``), and the capital, camel-case and joined names made from
    them; keys in those documents do not count as ordinary. The random ones
    are digests of ``strings`` numbers, in base 64 and in hexadecimal. The
    result has one value for each pair of characters of the alphabet.
    """
    every = max(1, docs.count() // sample)
    texts = docs.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).select("text")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_-]{4,}"), F.lit(0))).alias("word"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    digests = docs.sparkSession.range(strings).select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("word"))
    title = F.initcap("word")
    joined = [F.concat("word", title, title), *[F.concat_ws(mark, "word", "word", "word") for mark in "_-/"]]
    ordinary = words.where(F.col("word").rlike(ORDINARY)).select(F.explode(F.array("word", F.upper("word"), *joined)).alias("word"))
    labelled = ordinary.select(F.lit(0).alias("random"), "word").unionByName(digests.select(F.lit(1).alias("random"), "word"))
    letters = labelled.select("random", F.split("word", "").alias("letter"))
    pairs = letters.select("random", F.explode(F.arrays_zip("letter", F.expr("slice(letter, 2, size(letter))").alias("next"))).alias("p"))
    counts = pairs.where("p.next <> ''").groupBy("random", "p.letter", "p.next").count().collect()
    table = {(row.random, row.letter, row.next): row["count"] for row in counts}
    before = Counter()
    for (random, letter, _), count in table.items():
        before[random, letter] += count

    def chance(random: int, a: str, b: str) -> float:
        """A tenth is shared evenly, so that one unseen pair cannot decide alone."""
        seen = table.get((random, a, b), 0) / max(before[random, a], 1)
        return 0.9 * seen + 0.1 / len(ALPHABET)

    return [log(chance(1, a, b) / chance(0, a, b)) for a in ALPHABET for b in ALPHABET]


def random_spans(text: Column, scores: list[float], least: float = 12.0) -> Column:
    """Spans that the model of random strings explains better, within runs of key characters.

    The ratio is summed along a run and starts anew where it falls to zero, or
    by ``least`` below its highest value, so that words joined to a key do not
    hide it and two keys in one run stay apart. A stretch that reaches
    ``least`` is widened to the nearest joining marks, which gives whole keys.
    """
    size = len(ALPHABET)
    table = F.from_json(F.lit("[" + ",".join(f"{score:.4f}" for score in scores) + "]"), "array<double>")
    stretch = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    zero, none = F.lit(0), F.array().cast("array<struct<start:int,end:int>>")

    def state(total: Column, since: Column, best: Column, start: Column, end: Column, found: Column, at: Column, last: Column, step: Column) -> Column:
        return F.struct(
            total.cast("double").alias("sum"), since.cast("int").alias("since"), best.cast("double").alias("best"),
            start.cast("int").alias("start"), end.cast("int").alias("end"), found.alias("found"),
            at.cast("int").alias("at"), last.cast("int").alias("last"), step.cast("double").alias("step"),
        )

    def closed(s: Column) -> Column:
        return F.when(s["best"] >= least, F.concat(s["found"], F.array(stretch(s["start"], s["end"])))).otherwise(s["found"])

    def add(s: Column, place: Column) -> Column:
        """Adds the step to the character before ``place``, and looks up the next one."""
        total = s["sum"] + s["step"]
        step = F.when(s["last"] >= 0, F.get(table, s["last"] * size + place)).otherwise(0.0)
        ahead = s["at"] + 1, place, step
        anew = state(zero, s["at"] - 1, zero, zero, zero, closed(s), *ahead)
        higher = state(total, s["since"], total, s["since"], s["at"], s["found"], *ahead)
        lower = state(total, s["since"], s["best"], s["start"], s["end"], s["found"], *ahead)
        return F.when((total <= 0) | (total < s["best"] - least), anew).when(total > s["best"], higher).otherwise(lower)

    def keys(span: Column) -> Column:
        word = span["value"]
        places = F.transform(F.split(word, ""), lambda letter: F.instr(F.lit(ALPHABET), letter) - 1)
        # One more character takes in the last step.
        places = F.concat(F.filter(places, lambda place: place >= 0), F.array(zero))
        start = state(zero, zero, zero, zero, zero, none, zero, F.lit(-1), zero)
        found = F.aggregate(places, start, add, closed)

        def widened(s: Column) -> Column:
            """A mark at an end of the stretch joins it to its neighbour, unless the run ends there."""
            inner = F.substring(word, s["start"] + 1, s["end"] - s["start"])
            first = F.when(s["start"] > 0, F.length(F.regexp_extract(inner, "^[+/_-]*", 0))).otherwise(0)
            last = F.when(s["end"] < F.length(word), F.length(F.regexp_extract(inner, "[+/_-]*$", 0))).otherwise(0)
            before = F.when(first == 0, F.length(F.regexp_extract(F.substring(word, F.lit(1), s["start"]), "[^+/_-]*$", 0))).otherwise(0)
            after = F.when(last == 0, F.length(F.regexp_extract(F.substring(word, s["end"] + 1, F.length(word)), "^[^+/_-]*", 0))).otherwise(0)
            return stretch(s["start"] + first - before, s["end"] - last + after)

        whole = F.filter(F.array_distinct(F.transform(found, widened)), lambda s: s["end"] - s["start"] >= 16)
        return F.transform(whole, lambda s: F.struct(
            (span["start"] + s["start"]).alias("start"), span["kind"].alias("kind"), (span["start"] + s["end"]).alias("end"),
            F.substring(word, s["start"] + 1, s["end"] - s["start"]).alias("value"),
        ))

    return F.flatten(F.transform(_spans(text, "random", RUN, 0, 16), keys))


def secret_spans(text: Column, scores: list[float], least: float = 12.0) -> tuple[Column, Column]:
    """Base spans of a text column, and those with the models' further ones."""
    text = F.coalesce(text, F.lit(""))
    base = base_spans(text)
    return base, random_spans(text, scores, least)


def _joined(spans: Column) -> Column:
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _with_spans(docs: DataFrame, least: float, name: str) -> DataFrame:
    """Adds one struct column ``name``: the base spans and all spans, in order."""
    base, random = secret_spans(F.col("text"), transition_scores(docs), least)
    found = docs.withColumn(name, F.struct(base.alias("base"), random.alias("random")))
    apart = F.filter(
        f"{name}.random", lambda r: ~F.exists(f"{name}.base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    )
    return found.withColumn(name, F.struct(F.col(f"{name}.base"), F.array_sort(F.concat(f"{name}.base", apart)).alias("all")))


def secret_scan(docs: DataFrame, least: float = 12.0) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest and all spans.

    Offsets count code points, the end is exclusive. A null text is empty;
    null ids and repeated rows are kept; an empty table gives an empty
    result; other columns are ignored.
    """
    found = _with_spans(docs.select("doc_id", "text"), least, "found")
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in PATTERNS],
        F.sha2(_joined(F.col("found.base")), 256).alias("base_sha256"), _joined(F.col("found.all")).alias("spans"),
    )


def redact(docs: DataFrame, least: float = 12.0, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; all columns and rows stay."""
    name = "_".join(["found", *docs.columns])  # differs from every column
    found = _with_spans(docs, least, name)

    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        kept = F.when(apart, F.concat(state["text"], piece)).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.lit(2147483647)))
    clean = F.aggregate(f"{name}.all", start, add, rest)
    return found.withColumn("text", F.when(F.size(f"{name}.all") > 0, clean).otherwise(F.col("text"))).drop(name)
