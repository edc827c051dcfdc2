"""Encode words with a public tokenizer file, and sum numbers over the pieces of texts.

White space always ends a pre-token of these tokenizers, so a text's tokens are those of
its pieces.  A worker remembers the short pieces it has seen and hands only new ones to the
tokenizer library.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

# A piece starts at a space that stands before a visible character: byte-level
# tokenizers keep that space with the word after it.
BEFORE_SPACED_WORD = re.compile(r"(?= [!-~À-ɏ])")
# Bytes that the remembered pieces of a worker may take; beyond it the memory starts afresh.
REMEMBERED_BYTES = 200_000_000
# The longest piece worth remembering, in characters.  Text without spaces is one long piece.
LONGEST_REMEMBERED = 32
# What a remembered piece takes beside its characters.
_ENTRY_BYTES = 100
# Stands between words that are encoded together; any character that is one token will do.
_MARK = "^"
# New pieces encoded at a time.
TOGETHER = 20_000


def load_tokenizer(data: str):
    """The tokenizer whose JSON definition is ``data``; one thread, since Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def task_memory(key: tuple, make: Callable):
    """What earlier tasks of this Python worker made under ``key``, or a new one.

    Spark reuses its Python workers, but each task gets its own copy of this module.
    """
    memory = sys.modules.setdefault("_postlens_task_memory", types.ModuleType("_postlens_task_memory")).__dict__
    if key not in memory:
        memory[key] = make()
    return memory[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and where each word's ids begin (with a last end).

    The words are encoded as one text, which is several times faster than one by one.
    The tokenizer must treat white space as nothing but a boundary.
    """
    mark = tokenizer.encode(_MARK, add_special_tokens=False).ids
    marked = tokenizer.encode_batch_fast([f" {_MARK} ".join([*words, ""])], add_special_tokens=False)[0]
    ids = np.array(marked.ids, np.int64)
    ends = np.flatnonzero(ids == mark[0])
    if len(mark) == 1 and len(ends) == len(words):
        return np.delete(ids, ends), np.concatenate(([0], ends - np.arange(len(ends))))
    # A word holds the mark itself.
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    found = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding))
    return np.array(encoding.ids, np.int64), np.searchsorted(found, starts)


def packed_ids(tokenizer, words: list[str], id_bytes: int) -> Iterator[bytes]:
    """The ids of each word as little-endian integers."""
    ids, bounds = encode_words(tokenizer, words)
    data, bounds = ids.astype(f"<u{id_bytes}").tobytes(), (id_bytes * bounds).tolist()
    return (data[a:b] for a, b in zip(bounds, bounds[1:]))


class WordIds:
    """Encode texts, given as lists of words, and remember the words that come again.

    The memory has two halves: a full one is put aside, and what is found there moves to
    the new one, so rare words drop out.
    """

    def __init__(self, tokenizer, id_bytes: int):
        self.tokenizer, self.id_bytes = tokenizer, id_bytes
        self.recent, self.earlier, self.size = {}, {}, 0

    def __call__(self, texts: list[list[str]]) -> list[bytes]:
        return [b"".join(ids) for ids in self.by_word(texts)]

    def by_word(self, texts: list[list[str]]) -> list[list[bytes]]:
        """For each text, the ids of its words in order."""
        new = set().union(*texts).difference(self.recent)
        found = {word: self.earlier[word] for word in new.intersection(self.earlier)}
        fresh = list(new.difference(found))
        found.update(zip(fresh, packed_ids(self.tokenizer, fresh, self.id_bytes)))
        self.recent.update(found)
        ids = [list(map(self.recent.__getitem__, words)) for words in texts]
        for word in [w for w in new if len(w) > LONGEST_REMEMBERED]:
            del self.recent[word], found[word]
        self.size += sum(map(sys.getsizeof, chain(found, found.values()))) + _ENTRY_BYTES * len(found)
        if self.size > REMEMBERED_BYTES // 2:
            self.recent, self.earlier, self.size = {}, self.recent, 0
        return ids


class PieceSums:
    """Sum a number over the pieces of a text: known ones from memory, new ones from ``measure``, many at a time.

    The memory is bounded in bytes, whatever the texts hold.  ``start`` is always known.
    """

    def __init__(self, cut: Callable[[str], list[str]], measure: Callable[[list[str]], Iterable[int]], start: dict[str, int]):
        self.cut, self.measure, self.start = cut, measure, start
        self.known, self.size = dict(start), 0

    def __call__(self, text: str) -> int:
        return sum(self.by_piece(text))

    def by_piece(self, text: str) -> list[int]:
        """The numbers of the text's pieces in order."""
        pieces = self.cut(text)
        new = list(set(pieces).difference(self.known))
        for i in range(0, len(new), TOGETHER):
            some = new[i : i + TOGETHER]
            self.known.update(zip(some, self.measure(some)))
        numbers = list(map(self.known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
            else:
                self.size += sys.getsizeof(piece) + _ENTRY_BYTES
        if self.size > REMEMBERED_BYTES:
            self.known, self.size = dict(self.start), 0
        return numbers
