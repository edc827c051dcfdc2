"""Stable 64-bit hashes of the words of whole texts, for numpy work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

# Bytes split at a time; bounds the word objects that exist at once, not the text.
SLICE_BYTES = 1 << 22
_WHITE = b" \t\n\r\x0b\x0c"


def slices(data: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut ``data`` into slices of about ``size`` bytes that never split a word."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        yield data[start:end]
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One uint64 per word of a UTF-8 text; words are runs without ASCII white space."""
    parts = []
    for piece in slices(data):
        words = piece.split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    if not parts:
        return np.zeros(0, np.uint64)
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def roll(grams: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n``-word windows from those of the ``n - 1``-word windows."""
    return (grams[: len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15)) ^ _mixed(words[n - 1 :])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One uint64 per window of ``n`` consecutive words (none when there are fewer words)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    grams = _mixed(words)
    for k in range(2, n + 1):
        grams = roll(grams, words, k)
    return grams
