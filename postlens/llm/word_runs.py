"""Find passages in which a text says the same words over and over, and keep them once.

A run is a stretch of words that repeats with some period: words one period apart are
equal.  Comparing a text with itself at a lag draws a diagonal, and a run of period q is
a long match on diagonal q.  The diagonals are followed word by word: an earlier
occurrence of a word lengthens the match at its lag, and a lag without one ends there and
gives its run at once, if long enough.

A frequent word has very many earlier occurrences.  So an occurrence counts only with the
words before it, its context: first short contexts for short periods, then contexts twice
as long for periods up to twice as long.  Two occurrences of a context at different lags
within its own length would give the run a shorter period, so of each context only the
latest occurrence matters, and the work grows as n log n with a text of n words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.tasks import map_values

WORD = re.compile("[^\x20\x09-\x0d]+")
RUNS = "array<struct<start:long,length:long,period:long>>"


def _contexts(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For widths 1, 2, 4...: the words (ascending) whose last ``width`` words also stand elsewhere, and their numbers.

    Equal contexts have equal numbers, from 1.  A context of twice the width repeats only
    where both its halves do, so most words of ordinary text leave after a few widths.
    """
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    at, width = np.arange(len(ids)), 1
    while len(at):
        if width > 1:
            _, ids = np.unique(ids, return_inverse=True)
        repeated = np.bincount(ids)[ids] > 1
        at, ids = at[repeated], ids[repeated] + 1
        yield width, at, ids
        by_word = np.zeros(len(words), np.int64)
        by_word[at] = ids
        earlier = np.where(at >= width, by_word[at - width], 0)
        both = earlier > 0
        at, ids = at[both], ids[both] * (len(words) + 1) + earlier[both]
        width *= 2


def _lags(at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Words back to the latest occurrence of the same context; 0 at the first one."""
    order = np.argsort(ids, kind="stable")
    lags = np.zeros(len(at), np.int64)
    lags[order[1:]] = np.where(ids[order[1:]] == ids[order[:-1]], at[order[1:]] - at[order[:-1]], 0)
    return lags


def find_runs(words: list[str], min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run has at least ``min_length`` words and ``min_periods`` (3 or more) periods, its
    period is the smallest one, and neither neighbouring word would continue it.
    """
    if min_periods < 3:
        raise ValueError("min_periods is at least 3")
    shortest_match = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    first_width = 1 << (shortest_match.bit_length() - 1)
    found = []
    for width, at, ids in _contexts(words):
        if width < first_width:
            continue
        lags = _lags(at, ids)
        near = (lags > (width // 2 if width > first_width else 0)) & (lags <= width)
        diagonal, matched, last = 0, 0, -1

        def end() -> None:
            length = matched + diagonal
            if diagonal and length >= max(min_length, min_periods * diagonal):
                found.append((last + 1 - length, length, diagonal))

        for word, lag in zip(at[near].tolist(), lags[near].tolist()):
            if lag == diagonal and word == last + 1:
                matched += 1
            else:
                end()
                diagonal, matched = lag, width
            last = word
        end()
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    kept = bytearray(b"\1") * len(words)
    done = 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        first = max(first, done)
        if first < last:
            kept[first:last] = bytes(last - first)
            done = last
    return list(compress(words, kept))


def periodic_runs(
    docs: DataFrame, *, min_length: int = 24, min_periods: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_words``, its ``runs`` and the ``collapsed`` text, words joined by one space.

    Words are parted by ASCII white space.  A null text has no words, no runs and an empty
    collapsed text.  Repeated rows give repeated results, an empty table gives none, and
    other columns are not read.
    """

    def one(text: str | None) -> tuple:
        words = WORD.findall(text or "")
        runs = find_runs(words, min_length, min_periods)
        return len(words), runs, " ".join(collapse(words, runs))

    results = {"n_words": "long", "runs": RUNS, "collapsed": "string"}
    return map_values(docs.select(id_col, text_col), text_col, results, lambda: one)


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of ``periodic_runs``: its number of runs, the run with most periods, and checksums.

    The ratio of length to period is compared exactly: for texts of under 2^26 words, two
    different ratios are different as doubles too.  Ties go to the smaller start, then the
    smaller period; a document without runs has nulls.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct(r.length / r.period, -r.start, -r.period, r.length.alias("length"), r.alias("run"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("_most", most["run"]).select(
        id_col,
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_most.start").alias("start"),
        F.col("_most.length").alias("length"),
        F.col("_most.period").alias("period"),
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
