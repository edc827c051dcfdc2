"""Exact substring matching of many terms against many texts.

``match_terms`` lists the texts that contain a term; ``count_matches`` only counts them, by
group, inside the scan, so that its output does not grow with the texts.

Terms are compiled into an Aho-Corasick automaton inside each Python worker (from a
broadcast list) and every text is scanned once, whatever the number of terms.  When there are more than
``terms_per_pass`` distinct terms they are split by hash into passes whose results
are unioned, so each broadcast stays bounded and every term is still matched.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERMS_PER_PASS = 100_000
# Counts that a task gathers before it hands them on.
COUNTS_HELD = 1_000_000
# The automaton built last, with its term list: a list is known by its address only while it lives.
_AUTOMATA: dict[int, tuple] = {}


def _automaton(terms: list[str]):
    """The automaton of a broadcast term list, built once per Python worker."""
    key = id(terms)
    auto = _AUTOMATA.get(key, (None, None))[1]
    if auto is None:
        import ahocorasick

        auto = ahocorasick.Automaton()
        for term in terms:
            auto.add_word(term, term)
        auto.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = (terms, auto)
    return auto


def _passes(terms: DataFrame, terms_per_pass: int) -> Iterator[DataFrame]:
    """The rows of ``terms`` split by term, each part with about ``terms_per_pass`` distinct terms at most."""
    passes = math.ceil(terms.select(F.count_distinct("term")).first()[0] / terms_per_pass)
    for p in range(passes):
        yield terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == p) if passes > 1 else terms


def match_terms(
    spark,
    texts: DataFrame,
    terms: DataFrame,
    key: str,
    text_col: str = "text",
    term_col: str = "term",
    terms_per_pass: int = TERMS_PER_PASS,
) -> DataFrame:
    """Rows ``key, term`` for each text that contains a term as a case-sensitive substring.

    A text counts once per term however often the term occurs.  Null texts, null
    terms and the empty term match nothing here; callers treat the empty term apart.
    """
    distinct_terms = (
        terms.select(F.col(term_col).alias("term"))
        .where(F.col("term").isNotNull() & (F.length("term") > 0))
        .distinct()
    )
    key_type = texts.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("term", T.StringType())])
    source = texts.select(key, text_col).where(F.col(text_col).isNotNull())
    results = spark.createDataFrame([], out_schema)
    for chunk in _passes(distinct_terms, terms_per_pass):
        terms_here = [r["term"] for r in chunk.collect()]
        if not terms_here:
            continue
        bc = spark.sparkContext.broadcast(terms_here)

        def scan(batches: Iterator[pd.DataFrame], bc=bc) -> Iterator[pd.DataFrame]:
            auto = _automaton(bc.value)
            for batch in batches:
                keys, found_terms = [], []
                for k, text in zip(batch[key], batch[text_col]):
                    found = {term for _, term in auto.iter(text)}
                    keys.extend([k] * len(found))
                    found_terms.extend(found)
                yield pd.DataFrame({key: pd.Series(keys, dtype=object), "term": pd.Series(found_terms, dtype=object)})

        results = results.unionByName(source.mapInPandas(scan, out_schema))
    return results.withColumnRenamed("term", term_col) if term_col != "term" else results


def count_matches(spark, texts: DataFrame, wanted: DataFrame, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """``term, split, place, n``: texts that contain a term, counted by their place in a split.

    ``texts`` holds ``text`` and ``places``, an array with the place of the text in every split;
    ``wanted`` holds the pairs ``term, split`` to count.  Terms match as case-sensitive
    substrings, the empty term matches every text but null, and null terms match nothing.
    A task counts while it scans and hands on a row per pair and place, not per match.
    """
    schema = "term string, split int, place int, n long"
    source = texts.where(F.col("text").isNotNull()).select("text", F.col("places").cast("array<int>"))
    counts = spark.createDataFrame([], schema)
    for chunk in _passes(wanted.where(F.col("term").isNotNull()).distinct(), terms_per_pass):
        pairs = sorted((r["term"], r["split"]) for r in chunk.select("term", "split").collect())
        if pairs:
            shared = spark.sparkContext.broadcast(pairs)
            counts = counts.unionByName(source.mapInArrow(lambda batches, shared=shared: _counts(batches, shared.value), schema))
    return counts.groupBy("term", "split", "place").agg(F.sum("n").alias("n"))


def _counts(batches: Iterator[pa.RecordBatch], pairs: list[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Counts per (term, split) pair and place of one task."""
    terms = sorted({term for term, _ in pairs})
    number = {term: i for i, term in enumerate(terms)}
    sizes = np.bincount([number[term] for term, _ in pairs], minlength=len(terms))
    firsts, splits = np.cumsum(sizes) - sizes, np.array([split for _, split in pairs])
    everywhere = {0} if terms[0] == "" else set()
    visible = [term for term in terms if term]
    automaton = _automaton(visible) if visible else None
    held: Counter = Counter()

    def hand_on() -> pa.RecordBatch:
        keys = list(held)
        columns = [[pairs[p][0] for p, _ in keys], [pairs[p][1] for p, _ in keys], [place for _, place in keys], list(held.values())]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["term", "split", "place", "n"])

    for batch in batches:
        found, rows = [], []
        for row, text in enumerate(batch.column(0).to_pylist()):
            here = everywhere | {number[term] for _, term in automaton.iter(text)} if automaton else everywhere
            found.extend(here)
            rows.extend([row] * len(here))
        if not found:
            continue
        places = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        # A matched term counts once for each split that asks for it.
        times = sizes[found]
        pair = np.repeat(firsts[found], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = places[np.repeat(rows, times), splits[pair]]
        keys, n = np.unique(np.stack([pair, place]), axis=1, return_counts=True)
        held.update(dict(zip(zip(*keys.tolist()), n.tolist())))
        if len(held) > COUNTS_HELD:
            yield hand_on()
            held.clear()
    if held:
        yield hand_on()
