"""Token ids of texts under a public tokenizer that splits at white space."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

#: Distinct words whose ids a Python worker keeps before it starts afresh.
CACHED_WORDS = 1_200_000
#: Lines of Latin letters with closing marks, the bulk of running text; both groups are empty for any other line.
PLAIN_WORD = re.compile("^(?:([a-zß-öø-ÿ]+)([!#$%&()*+,./:;=?@-]*)|.*)$", re.MULTILINE)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of tokenizer ``name`` in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of words seen before.

    Only for tokenizers whose tokens never span ASCII white space and drop
    it, such as BPE with word ends: there the ids of a text are the ids of
    its white-space-separated words, one after the other. If the tokenizer
    also lower-cases and takes runs of letters whole, plain words skip its
    normalising and splitting, and share the ids of their letters.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.letters = Tokenizer.from_str(content)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        marks = [",", ".", "!#$%&()*+,./:;=?@-", ".,%%%"]
        street, a, *closing = self._ids(self.letters, ["straße", "à", *marks])
        self.plain_words = self._ids(self.library, ["STRAßE À" + mark for mark in marks]) == [street + a + mark for mark in closing]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    @staticmethod
    def _ids(library, texts: list[str]) -> list[bytes]:
        found = library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _learn(self, words: list[bytes]) -> None:
        texts = b"\n".join(words).decode("utf-8").split("\n")
        split = PLAIN_WORD.findall("\n".join(texts).lower()) if self.plain_words else [("", "")] * len(texts)
        # Letters and marks are learnt once, however many words they make up.
        parts = list({part for both in split for part in both if part not in self.parts})
        self.parts.update(zip(parts, self._ids(self.letters, parts)))
        others = [text for text, (letters, _) in zip(texts, split) if not letters]
        known = iter(self._ids(self.library, others))
        part = self.parts
        self.known.update(
            (word, part[letters] + part[marks] if letters else next(known)) for word, (letters, marks) in zip(words, split)
        )

    def encode(self, texts: Iterable[str], characters: int = 4_000_000) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        New words are learnt together for about ``characters`` of text.
        """
        held: list[list[bytes]] = []
        size = 0
        for text in texts:
            raw = text.encode("utf-8")  # special strings, as in <|end|>, keep their case
            held.append((raw.lower() if self.plain_words and b"<|" not in raw else raw).split())
            size += len(text)
            if size >= characters:
                yield from self._flush(held)
                held, size = [], 0
        yield from self._flush(held)

    def _flush(self, held: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            self.parts = {"": b""}
        missing = [word for word in set().union(*held) if word not in self.known]
        for at in range(0, len(missing), 200_000):
            self._learn(missing[at : at + 200_000])
        for words in held:
            yield b"".join(map(self.known.__getitem__, words))


@cache
def word_tokenizer(content: str) -> WordTokenizer:
    """One tokenizer for each worker process and tokenizer file."""
    return WordTokenizer(content)
