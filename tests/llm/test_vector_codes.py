"""Vector codes against a plain reading of the same training, and on odd tables."""

import math

import numpy as np
import pytest

from postlens.llm.vector_codes import CodebookSettings, compress_vectors


def _slow_codes(rows, parts, entries, rounds):
    kept = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = [[tuple(v[p * len(v) // parts : (p + 1) * len(v) // parts]) for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((away(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(p, c[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, f in zip(cut, found) if f[p] == k]
                if own:
                    books[p] = [*books[p][:k], tuple(sum(x) // len(own) for x in zip(*own)), *books[p][k + 1 :]]
    last = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    errors = {}
    for (_, label, _), f in zip(kept, last):
        errors[label] = errors.get(label, 0) + sum(e for e, _ in f)
    return [(i, label, bytes(k for _, k in f), sum(e for e, _ in f), errors[label]) for (i, label, _), f in zip(kept, last)], books


SCHEMA = "vec_id long, label int, embedding array<float>, error string"


def test_codes_equal_a_plain_reading(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(i % 3) if i % 5 else None, rng.normal(0, 0.2, 8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(900 + i, 1, rows[7][2]) for i in range(5)]
    rows += [(950, 1, None), (951, 1, [None] + [0.0] * 7), (952, 1, [math.nan] * 8), (953, 1, [math.inf] + [0.0] * 7)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    coded, books = compress_vectors(vectors, CodebookSettings(parts=4, entries=6))
    expected, slow_books = _slow_codes(rows, 4, 6, 2)
    assert sorted((r.vec_id, r.label, bytes(r.code), r.error, r.label_error) for r in coded.collect()) == expected
    assert books.tolist() == [[list(e) for e in part] for part in slow_books]


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, None, [0.5] * 16, "")] * 3, SCHEMA)
    assert [(bytes(r.code), r.label_error) for r in compress_vectors(vectors)[0].collect()] == [(bytes(16), 0)] * 3
    assert compress_vectors(vectors.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, None, [0.5] * 15, "")], SCHEMA))
