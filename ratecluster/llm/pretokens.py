"""Tokenizing by distinct pre-tokens.

A tokenizer that drops white space treats the words between it one by one. So a
word needs to be tokenized once, however often it occurs, and the library's
result for a text is put together from those of its words.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words in a table. Every Python worker has one, so this bounds its memory whatever the corpus.
MOST_WORDS = 300_000
#: Bytes of text whose words are looked up together.
BLOCK = 1 << 22
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


#: How byte-level tokenizers write bytes: those that can't be printed as letters from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + place for place, byte in enumerate(sorted({*range(256)} - {*PRINTED}))}


def load(path: str) -> str:
    """A tokenizer file as text, to be sent along with the tasks."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids("ab \n ab") != ids("ab") * 2 or ids(" \t"):
        raise ValueError(f"{path} doesn't drop white space, so its words depend on each other")
    return definition


class WordTokens(dict):
    """By word (UTF-8 bytes without white space), what ``value`` makes of its ids.

    Words are tokenized when first asked for. The table starts anew when it is
    full, which costs time but changes no result.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The tokenizer makes a new object whenever it is asked for one of its parts.
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or rb"(?!)")
        #: Whether letters are lower-cased and set apart from the marks after them,
        #: and no special token is made of letters.
        self.plain = self.ids("Ab.,") == self.ids("ab") + self.ids(".,") and not any(token.isalpha() for token in special)
        #: Whether letters of all scripts are kept together and their bytes written as letters.
        self.byte_letters = self.plain and all(
            self.tokenizer.pre_tokenizer.pre_tokenize_str(text) == [(text.encode().decode("latin-1").translate(BYTE_LETTERS), (0, len(text)))]
            for text in ("é", "größe", "слово", "日本語", "한국어")
        )
        # Letters that normalize by themselves, whatever stands beside them, and how their bytes are written.
        normal = {letter: self.normalize(letter) for letter in map(chr, range(0x250)) if letter.isalpha()} if self.byte_letters else {}
        normal = {letter: small for letter, small in normal.items() if small.isalpha()}
        if normal and self.normalize("".join(normal)) != "".join(normal.values()):
            normal = {}
        self.written = str.maketrans({letter: self.write(small) for letter, small in normal.items()})
        self.common = re.compile(f"[{''.join(normal)}]+" if normal else "(?!)")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def normalize(self, text: str) -> str:
        return self.normalizer.normalize_str(text)

    @staticmethod
    def write(text: str) -> str:
        return text.encode().decode("latin-1").translate(BYTE_LETTERS)

    def value(self, ids: list[int]) -> object:
        raise NotImplementedError

    def __missing__(self, word: bytes) -> object:
        if len(self) >= MOST_WORDS:
            self.clear()
        if self.plain and word.isalpha():  # only ASCII letters
            small = word.lower()
            found = self.piece(word.decode()) if small == word else self[small]
        elif self.plain and (letters := word.rstrip(MARKS)) != word and self.ends_in_letter(letters) and not self.special.search(word):
            found = self[letters] + self[word[len(letters) :]]
        else:
            letters = self.only_letters(word)
            found = self.piece(letters) if letters else self.value(self.ids(word.decode()))
        self[word] = found
        return found

    def only_letters(self, word: bytes) -> str:
        """The single pre-token of a word of letters, also other than ASCII; else nothing."""
        text = word.decode()
        if self.common.fullmatch(text):
            return text.translate(self.written)
        if not self.byte_letters or not text.isalpha():
            return ""
        normal = self.normalize(text)
        return self.write(normal) if normal.isalpha() else ""

    def ends_in_letter(self, letters: bytes) -> bool:
        """Whether what stands before a word's last marks ends in a letter, also after normalizing."""
        if letters[-1:].isalpha() or not letters:
            return letters != b""
        text = letters.decode()
        return self.common.fullmatch(text) is not None or self.normalize(text).isalpha()

    def piece(self, piece: str) -> object:
        return self.value([token.id for token in self.model.tokenize(piece)])


class WordCounts(WordTokens):
    """By word, its number of tokens."""

    def value(self, ids: list[int]) -> int:
        return len(ids)


class WordIds(WordTokens):
    """By word, its ids as little-endian unsigned 32-bit numbers."""

    def value(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_counts(definition: str) -> WordCounts:
    """The table of this Python worker, kept from task to task."""
    return WordCounts(definition)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The table of this Python worker, kept from task to task."""
    return WordIds(definition)


def text_ids(texts: pa.BinaryArray, words: WordIds) -> Iterator[memoryview]:
    """The ids of each text, as :class:`WordIds` writes them.

    Texts are taken in blocks, whose distinct words are looked up once each."""
    block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        split = pc.ascii_split_whitespace(texts[start:end].view(pa.string()))
        coded = split.flatten().dictionary_encode()
        kinds = pa.array(map(words.__getitem__, coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)), pa.binary())
        found = kinds.take(coded.indices)
        _, places, ids = found.buffers()
        bounds = np.frombuffer(places, np.int32)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        ids = memoryview(ids or b"")
        yield from (ids[first:last] for first, last in zip(bounds[:-1], bounds[1:]))
    # Arrow would keep the blocks' memory while the table of words grows.
    pa.default_memory_pool().release_unused()
