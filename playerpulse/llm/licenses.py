"""License scans by template matching over words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of words: letters (lower-cased), digits and everything beyond ASCII.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Names of licenses, each with its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Fixed wordings of common short notices; ``whole_texts`` has whole licenses. [[ ]] encloses optional wording; {{n}}
#: stands for up to n words of any kind, such as a name or a year.
TEMPLATES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "[[and associated documentation files]] [[the software]] to deal in the software without restriction",
    "apache-notice": "licensed under the apache license [[version 2 0]] [[the license]] you may not use this "
    "{{3}} except in compliance with the license",
    "apache-short": "licensed under the apache license [[version]] {{2}}",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu [[lesser]] [[affero]] general public license "
    "[[as published by the free software foundation]]",
    "mit-short": "[[released]] [[licensed]] under the [[terms of the]] mit license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "all-rights-reserved": "copyright [[c]] {{8}} all rights reserved",
}

#: Notices that only open a license, with that license: alone they are a part of its wording.
OPENINGS = {"mit-grant": "mit-text", "bsd-grant": "bsd-2-clause-text"}


def whole_texts() -> dict[str, str]:
    """Templates of whole license texts, from the files of the package."""
    found = (file for file in files(__package__).joinpath("license_texts").iterdir() if file.name.endswith(".txt"))
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in sorted(found, key=lambda file: file.name)}


def compile_notices(templates: dict[str, str]) -> list[Automaton]:
    """Automata of all templates; an opening is measured against its whole license."""
    machines = {label: compile_template(label, template) for label, template in templates.items()}
    for opening, whole in OPENINGS.items():
        if opening in machines and whole in machines:
            machines[opening].n_words = machines[whole].n_words
    return list(machines.values())


@dataclass
class Automaton:
    """Word automaton of one template: from each state by a word, any word, or nothing."""

    label: str
    by_word: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    by_any: dict[int, int] = field(default_factory=dict)
    by_none: dict[int, list[int]] = field(default_factory=dict)
    needed: bytes = b""
    n_words: int = 0

    def _closure(self, states: dict[int, int]) -> dict[int, int]:
        """Adds the states reached without a word; values are fixed words matched."""
        waiting = list(states)
        while waiting:
            state = waiting.pop()
            for target in self.by_none.get(state, ()):
                if states.get(target, -1) < states[state]:
                    states[target] = states[state]
                    waiting.append(target)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """Most fixed words matched by an accepted run from ``start``, or None."""
        states, best, last = self._closure({0: 0}), None, len(self.by_word) - 1
        while states:
            if last in states:
                best = max(best or 0, states[last])
            if start == len(words):
                break
            following: dict[int, int] = {}
            for state, matched in states.items():
                target = self.by_word[state].get(words[start])
                for to, value in ((target, matched + 1), (self.by_any.get(state), matched)):
                    if to is not None and following.get(to, -1) < value:
                        following[to] = value
            states, start = self._closure(following), start + 1
        return best


def compile_template(label: str, template: str) -> Automaton:
    """Automaton of a template; its longest mandatory wording is ``needed``."""
    machine, opened, runs = Automaton(label), [], [[]]

    def state() -> int:
        machine.by_word.append({})
        return len(machine.by_word) - 1

    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
        here = len(machine.by_word) - 1
        if part == "[[":
            opened.append(here)
            runs.append([])
        elif part == "]]":
            machine.by_none.setdefault(opened.pop(), []).append(state())
            machine.by_none.setdefault(here, []).append(here + 1)
            runs.append([])
        elif part.startswith("{{"):
            for _ in range(int(part[2:-2])):
                here = state() - 1
                machine.by_any[here] = here + 1
                machine.by_none.setdefault(here, []).append(here + 1)
            runs.append([])
        else:
            machine.by_word[here][part.encode("utf-8")] = state()
            machine.n_words += 1
            if not opened:
                runs[-1].append(part)
    machine.needed = f" {' '.join(max(runs, key=len))} ".encode("utf-8")
    return machine


def scan(text: str | None, names: list[Automaton], templates: list[Automaton]) -> tuple:
    """Counts, places, labels and score of one text (see ``license_scan``)."""
    words = (text or "").encode("utf-8").translate(TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places, labels, more, score = [], set(), set(), 0.0
    for machine in (*names, *templates):
        if machine.needed not in joined:
            continue
        first = {word for state in machine._closure({0: 0}) for word in machine.by_word[state]}
        for at in (i for i, word in enumerate(words) if word in first):
            matched = machine.match(words, at)
            if matched is None:
                continue
            score = max(score, matched / machine.n_words)
            if machine in names:
                places.append(at)
                labels.add(machine.label)
            more.add(machine.label)
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(labels)), ",".join(sorted(more)), score


def license_scan(docs: DataFrame, names: dict[str, str] = NAMES, templates: dict[str, str] | None = None) -> DataFrame:
    """License names, short notices and whole license texts in every text.

    A template matches where all its mandatory words follow one another in
    order; optional regions may be missing, replaceable ones hold anything up
    to their length. Returns ``n_words``, the number of places of license
    names (``n_base``) with the first and last place, ``base_labels`` from the
    names, ``labels`` with those of the notices too, and ``score``: the
    largest share of a matched template's wording, optional parts included; the
    opening sentence of a license counts as its share of the whole license.
    Null and empty texts match nothing; null ids and repeated rows are kept;
    an empty table gives an empty result; other columns are ignored.
    """
    by_name = [compile_template(label, name) for name, label in names.items()]
    by_notice = compile_notices(TEMPLATES | whole_texts() if templates is None else templates)
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    columns = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text.as_py(), by_name, by_notice) for text in batch["text"]]
            arrays = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
