"""Encoding a text word by word, with the codes of seen words kept per worker.

Tokenizers of the byte-level and SentencePiece kinds never join a piece across
the space before a word, so a text's code is the codes of its words in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Codes kept by one Python worker before it starts afresh; bounds its memory.
CACHED_WORDS = 500_000

#: Mean length of the kept words beyond which the worker starts afresh as well.
CHARACTERS = 20

#: Letters, then marks other than an apostrophe.
MARKED = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

#: A space that begins a word. Other white space stays with the word before it.
_WORD_START = re.compile(r" (?=\S)")


class WordCodes:
    """Bytes of each word's codes, made in batches by ``encode`` on first sight.

    ``ending`` splits a word into two parts that the tokenizer always keeps
    apart, so that a word is not encoded again for every mark that follows it.
    At most ``most`` words, with ``CHARACTERS`` characters for each on average,
    are kept between texts.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]],
                 ending: re.Pattern | None = None, most: int = CACHED_WORDS) -> None:
        self._encode, self._ending, self._most = encode, ending, most
        self._codes: dict[str, bytes] = {}
        self._characters = 0

    def _add(self, words: set[str]) -> None:
        codes = self._codes
        split = [m for m in map(self._ending.fullmatch, words) if m] if self._ending else []
        parts = {part for m in split for part in m.groups()}.difference(codes)
        new = list(parts.union(words.difference(m.group() for m in split)))
        codes.update(zip(new, self._encode(new)))
        codes.update((m.group(), codes[m[1]] + codes[m[2]]) for m in split)
        self._characters += sum(map(len, words)) + sum(map(len, parts))

    def text(self, text: str) -> bytes:
        """The codes of all words of ``text``, joined."""
        head, *rest = _WORD_START.split(text)
        words = [head] if head else []
        words += [" " + w for w in rest]
        new = set(words).difference(self._codes)
        if new:
            self._add(new)
        coded = b"".join(map(self._codes.__getitem__, words))
        if len(self._codes) > self._most or self._characters > self._most * CHARACTERS:
            self._codes.clear()
            self._characters = 0
        return coded
