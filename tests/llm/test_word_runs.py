"""Periodic runs of words against a reading that tries every period."""

import hashlib
import random
from fractions import Fraction

import pytest

from postlens.llm.word_runs import collapse, find_runs, periodic_runs, summarise_runs


def _slow_runs(words, min_length, min_periods):
    n, found = len(words), {}
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, min_periods * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((s, length, q) for (s, length), q in found.items())


def _made_up_words(rng):
    words, size = [], rng.choice([0, 5, 30, 80, 200])
    while len(words) < size:
        letters = "abcde"[: rng.choice([1, 2, 2, 3, 5])]
        unit = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 17, 30]))]
        words += (unit * rng.randint(1, 12))[: rng.randint(1, 150)]
    return words


def test_runs_equal_every_period_tried():
    rng = random.Random(3)
    for _ in range(3000):
        words, length, periods = _made_up_words(rng), rng.choice([3, 6, 24, 24, 40]), rng.choice([3, 3, 4])
        runs = find_runs(words, length, periods)
        assert runs == _slow_runs(words, length, periods)
        repeated = {i for start, n, period in runs for i in range(start + period, start + n)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeated]
    with pytest.raises(ValueError):
        find_runs(["a"], min_periods=2)


def test_a_very_long_text_of_one_word_is_one_run():
    assert find_runs(["la"] * 300_000) == [(0, 300_000, 1)]


def test_runs_of_a_table(spark):
    rng = random.Random(4)
    texts = [" ".join(_made_up_words(rng)) for _ in range(60)] + [None, "", " \n\t ", "ten\tgreen\rbottles " * 30, "é\u00a0è " * 40]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[-2:] + [(None, "x", None)], "doc_id long, text string, runs string")
    got = summarise_runs(periodic_runs(docs)).collect()
    assert len(got) == len(rows) + 3
    for r in got:
        words = (texts[r.doc_id] or "").replace("\u00a0", "_").split() if r.doc_id is not None else ["x"]
        runs = _slow_runs(words, 24, 3)
        most = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        assert (r.n_words, r.n_runs, r.start, r.length, r.period) == (len(words), len(runs), *most)
        assert r.exponent_milli == (1000 * most[1] // most[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        kept = " ".join(collapse(words, runs)).replace("_", "\u00a0")
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
