"""Encoding text with a word-level tokenizer, remembering each word's ids."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain


PUNCTUATION = string.punctuation.encode()
LATIN_ENDS = re.compile(rb"[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]").fullmatch
LATIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
# Byte-level vocabularies write bytes 0x80 to 0xA0 and 0xAD as characters from U+0122 on.
BYTE_LETTERS = {byte: 0x122 + k for k, byte in enumerate([*range(0x80, 0xA1), 0xAD])}


def plain_parts(word: bytes) -> tuple[bytes, ...]:
    """The word in lower case, and the punctuation after its last letter as a part of its own."""
    if b"<" in word:  # may be a special token, which keeps its case
        return (word,)
    head = word.rstrip(PUNCTUATION)
    if len(head) < len(word) and (LATIN_ENDS(head[-1:]) or LATIN_ENDS(head[-2:])):
        return head.lower(), word[len(head):]
    return (word.lower(),)


class WordTokenizer:
    """Encodes white-space-separated words on their own and keeps their ids.

    Right for byte-level tokenizers that drop white space, lower-case letters, part words from
    punctuation and keep runs of letters whole; then the result equals encoding the whole text.
    Words repeat, so most of a text is look-ups, and a new word may be a known one with a capital
    or punctuation after it.  After every ``max_words`` words, those not met since the last time are forgotten.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)  # lower-case Latin letters need no preparation
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes], tokenizer, as_text: Callable[[bytes], str]) -> None:
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            encoded = tokenizer.encode_batch_fast(list(map(as_text, part)), add_special_tokens=False)
            self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))

    def _unknown(self, words: Iterable[bytes]) -> set[bytes]:
        """The words without ids; ids of words met before the last clearing are taken over."""
        new = set(words).difference(self.known)
        again = set(filter(self.older.__contains__, new))
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        return new - again

    def encode(self, text: bytes) -> bytes:
        """The token ids of UTF-8 text as little-endian unsigned 32-bit integers."""
        words = text.split()
        if len(self.known) > self.max_words:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, words))
        if missing := [k for k, found in enumerate(ids) if found is None]:
            parts = {w: plain_parts(w) for w in self._unknown(words[k] for k in missing)}
            latin, others = [], []
            for part in self._unknown(chain.from_iterable(parts.values())):
                (latin if LATIN_WORD(part) else others).append(part)
            self._learn(latin, self.letters, lambda w: w.decode("latin-1").translate(BYTE_LETTERS))
            self._learn(others, self.tokenizer, lambda w: w.decode("utf-8", "replace"))
            self.known.update((w, b"".join(map(self.known.__getitem__, both))) for w, both in parts.items() if both != (w,))
            for k in missing:
                ids[k] = self.known[words[k]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def release_tokenizer() -> None:
    """Free the words that earlier tasks of this Python worker kept, for work that needs the memory."""
    shared_tokenizer.cache_clear()
