"""Quality rules on repetition: how much of a text lies inside repeated lines and phrases.

Each text is read once inside a task.  Rolling hashes give the word windows of every
length from 5 to 10; a window of n + 1 words can only repeat where one of n words does,
so the search ends at the first length without repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import words as W
from postlens.llm.tasks import map_values

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of the repetition rules.

    ``min_words`` and ``repeat_percent`` are the base rule: enough words, and at most
    that percentage of them in 5-word windows that occur twice or more.  The other
    limits are shares of a text's word characters inside later copies (the first
    occurrence is not held against a text) of repeated lines and of repeated n-grams.
    They leave room for a short text that closes with its opening line.
    """

    min_words: int = 10
    repeat_percent: int = 20
    line_share: float = 0.30
    gram_shares: dict[int, float] = field(
        default_factory=lambda: {5: 0.150, 6: 0.145, 7: 0.140, 8: 0.135, 9: 0.130, 10: 0.125}
    )


def _covered(windows: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in the windows that start at the positions ``windows``."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[windows] += 1
    steps[windows + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def _repeats(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of windows that occur twice or more, and of those that are later copies."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    later = order[1:][same]
    return np.union1d(later, order[:-1][same]), later


def _characters(data: bytes) -> tuple[np.ndarray, int]:
    """Code points of each word, and the symbols in the text."""
    lengths = [np.zeros(0, np.int64)]
    symbols = 0
    for piece in W.slices(data):
        b = np.frombuffer(piece, np.uint8)
        inside = np.ones(len(b) + 2, bool)
        inside[[0, -1]] = False
        inside[1:-1] = (b != 32) & ((b < 9) | (b > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        points = np.concatenate(([0], np.cumsum((b & 0xC0) != 0x80)))
        lengths.append(points[edges[1::2]] - points[edges[::2]])
        symbols += sum(map(piece.count, (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS)))))
    return np.concatenate(lengths), symbols


def _repeated_lines(data: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the word characters in them."""
    seen, count, chars = set(), 0, 0
    for line in data.split(b"\n"):
        if line in seen:
            count += 1
            chars += sum(len(w.decode()) for w in line.split())
        elif line.strip():
            seen.add(line)
    return count, chars


def measure(data: bytes, rules: RepetitionRules) -> tuple:
    """The measures of one UTF-8 text, in the order of ``MEASURES``."""
    hashes = W.word_hashes(data)
    lengths, n_symbols = _characters(data)
    n_words, total = len(hashes), int(lengths.sum())
    n_lines, line_chars = _repeated_lines(data)
    n_repeat, worst = 0, 0.0
    grams = W.window_hashes(hashes, 5)
    for n in range(5, max(rules.gram_shares) + 1):
        if n > 5:
            if n_words < n:
                break
            grams = W.roll(grams, hashes, n)
        both, later = _repeats(grams)
        if not len(both):
            break
        if n == 5:
            n_repeat = int(_covered(both, n, n_words).sum())
        if n in rules.gram_shares:
            share = lengths[_covered(later, n, n_words)].sum() / total
            worst = max(worst, share / rules.gram_shares[n])
    base_failed = n_words < rules.min_words or 100 * n_repeat > rules.repeat_percent * n_words
    line_share = line_chars / total if total else 0.0
    kept = not base_failed and worst <= 1 and line_share <= rules.line_share
    return n_words, total, n_symbols, n_lines, n_repeat, line_share, float(worst), base_failed, bool(kept)


MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "dup_line_share": "double",
    "worst_gram_share": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


def repetition_measures(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, measures and verdict.

    A null text counts as empty: no words, so it fails the base rule.  Repeated rows
    give repeated results, an empty table gives none, and other columns are not read.
    ``worst_gram_share`` is the largest n-gram share relative to its limit.
    """
    slim = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    return map_values(slim, "_text", MEASURES, lambda: lambda text: measure(text or b"", rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), *, text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, that the repetition rules keep."""

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t or b"", rules)[-1] for t in texts], dtype=bool)

    return docs.where(passes(F.col(text_col).cast("binary")))
