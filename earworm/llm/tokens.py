"""Token ids of whole texts, with a bounded memory of words already encoded.

A byte-level BPE tokenizer cuts a text into words before it merges bytes, and a
space that stands between a word and another always starts a new word. So the
ids of a text are the ids of its space-separated parts in a row, and each part
needs the tokenizer once. Texts with more white space after a space go to the
tokenizer whole.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import lru_cache

KNOWN_WORDS = 1_000_000
LONGEST_KNOWN = 48
BATCH_CHARS = 1_000_000

# Byte-level vocabularies spell each byte as one character: printable ones as
# themselves, the others by the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE = chr(SPELLING[ord(" ")])


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class UnusualSpaces(Exception):
    """White space before or after a space: only the whole text gives its ids."""


class KnownWords(dict):
    """The ids of words that follow a space; a word is encoded when it is first looked up.

    Only words seen since the last renewal stay at the next one, so common words are encoded once.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.line = self.encoded("\n")

    def renew(self) -> None:
        self.older = dict(self)
        self.clear()

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, text: str) -> bytes:
        """Letters, with or without a space before them, are merged as one, so the merges alone give their ids."""
        spelled = text.replace(" ", SPACE) if text.isascii() else text.encode().decode("latin-1").translate(SPELLING)
        return array("I", [t.id for t in self.merge(spelled)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # Letters, the marks after them, and a single line end are apart to the tokenizer.
            stem = word.rstrip(string.punctuation)
            if stem.isalpha():
                marks = word[len(stem):]
                if marks not in self.marks:
                    self.marks[marks] = self.encoded(marks)
                ids = self[stem] + self.marks[marks] if marks else self.letters(" " + word)
            elif not word or word[0].isspace():
                raise UnusualSpaces
            else:
                head, _, tail = word.partition("\n")
                alone = tail.isalpha() and not head[-1].isspace()
                ids = self[head] + self.line + self.letters(tail) if alone else self.encoded(" " + word)
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        self.known_words = known_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = KnownWords(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        if 2 * len(self.known) > self.known_words:
            self.known.renew()
        return [self.ids(text) for text in texts]

    def ids(self, text: str) -> bytes:
        if not any(s in text for s in self.special):
            first, *words = text.split(" ")
            try:
                return self.known.encoded(first) + b"".join(map(self.known.__getitem__, words))
            except UnusualSpaces:
                pass
        return self.known.encoded(text)


@lru_cache(maxsize=2)
def encoder(path: str, known_words: int = KNOWN_WORDS) -> WordEncoder:
    """One encoder per worker process and file; a million known words take about 200 MB."""
    return WordEncoder(path, known_words)


def slices(texts: list[str | None], most: int = BATCH_CHARS) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` characters, or one long text."""
    found, first, chars = [], 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and chars + n > most:
            found.append((first, i))
            first, chars = i, 0
        chars += n
    if first < len(texts):
        found.append((first, len(texts)))
    return found
