"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Each permutation gives two signature values, its minimum and its maximum, so a
signature of 216 values costs 108 hash evaluations per shingle.  Six values make a
band, and documents that share a band are candidates: of two that are just similar
enough (0.8), 36 bands miss one pair in about 50,000.

Candidates are never listed in pairs.  Texts with equal sets are one node.  A first
round compares each node with the smallest node of its bands and joins most groups.
Where a band still holds several components, the nodes outside the largest of them are
compared with all nodes of such bands, in blocks of bounded size inside tasks, and only
links between components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import words as W
from postlens.llm.components import connected_components
from postlens.llm.stored import row_key, run_folder, stored
from postlens.llm.tasks import map_values

BANDS = 36
ROWS = 6
# Shingles hashed under all permutations at a time.
_CHUNK = 512
# Shingle sets are compared in blocks of about this size.
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when their sets of ``shingle``-word shingles overlap by ``percent``."""

    shingle: int = 5
    percent: int = 80


def shingle_set(data: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text, A-Z in lower case.

    A text of fewer words has its whole sequence as its one shingle; without words
    the set is empty.
    """
    words = W.word_hashes(data.lower())
    return np.unique(W.window_hashes(words, min(n, len(words)))) if len(words) else words


def _factors() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One int64 key per band from the minima and maxima under each permutation."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        hashed = shingles[i : i + _CHUNK, None] * factors
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    values = np.stack([low, high], axis=1).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _sketch(n: int):
    """The function from a text to ``n_shingles, node, bands``; ``node`` names its shingle set."""
    factors = _factors()

    def sketch(text: bytes | None) -> tuple:
        s = shingle_set(text or b"", n)
        if not len(s):
            return 0, None, None
        node = xxhash.xxh3_64_intdigest(s.tobytes())
        return len(s), int(np.uint64(node).view(np.int64)), band_keys(s, factors)

    return sketch


def _blocks(sets: DataFrame, name: str) -> DataFrame:
    """Pack ``home, component, shingles`` rows into blocks of bounded size per home."""
    sizes = sets.groupBy("home").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("_n"))
    return (
        sets.join(sizes, "home")
        .groupBy("home", F.pmod(F.xxhash64("node"), F.col("_n")).alias("_block"))
        .agg(F.collect_list(F.struct("component", "shingles")).alias(name))
        .drop("_block")
    )


def _overlaps(one: np.ndarray, values: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """How many shingles ``one`` shares with each of ``n`` sets, given as sorted values with owners."""
    start = np.searchsorted(values, one, "left")
    count = np.searchsorted(values, one, "right") - start
    total = int(count.sum())
    at = np.arange(total) + np.repeat(start - (np.cumsum(count) - count), count)
    return np.bincount(owners[at], minlength=n)


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that join the components of each pair of blocks, and none to spare."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            links = []
            for lefts, rights in zip(b["lefts"], b["rights"]):
                sets = [np.frombuffer(r["shingles"], np.uint64) for r in rights]
                names, group = np.unique([r["component"] for r in (*rights, *lefts)], return_inverse=True)
                sizes = np.array([len(s) for s in sets])
                values = np.concatenate(sets)
                order = np.argsort(values, kind="stable")
                values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
                joined = np.arange(len(names))
                for i, left in enumerate(lefts, len(sets)):
                    one = np.frombuffer(left["shingles"], np.uint64)
                    shared = _overlaps(one, values, owners, len(sets))
                    near = group[: len(sets)][100 * shared >= percent * (sizes + len(one) - shared)]
                    own = group[i]
                    _, first = np.unique(joined[near], return_index=True)
                    for other in near[first]:
                        if joined[other] != joined[own]:
                            links.append((names[own], names[other]))
                            joined[joined == joined[other]] = joined[own]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.select("lefts", "rights").mapInPandas(rows, "a long, b long").distinct()


def _components(members: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``node, component`` for nodes that have links; ``members`` holds ``band, node, low``."""
    nearest = members.groupBy("node").agg(F.min("low").alias("home")).where("node <> home")
    leaders = nearest.select("home").distinct().join(sets.withColumnRenamed("node", "home"), "home")
    leaders = leaders.select("home", F.array(F.struct(F.col("home").alias("component"), "shingles")).alias("lefts"))
    others = _blocks(nearest.join(sets, "node").withColumn("component", F.col("node")), "rights")
    first = connected_components(_linked(others.join(leaders, "home"), percent), f"{folder}/first")
    first = stored(first, folder, "first_components")

    sizes = first.groupBy("component").count()
    placed = members.join(first.join(sizes, "component"), "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"), F.coalesce("count", F.lit(1)).alias("size")
    )
    placed = stored(placed, folder, "placed")
    still_open = (
        placed.groupBy("band")
        .agg(F.min("component").alias("one"), F.max("component").alias("other"), F.max(F.struct("size", "component")).alias("top"))
        .where("one <> other")
        .select("band", F.col("top.component").alias("home"))
    )
    visits = stored(placed.join(still_open, "band").select("home", "node", "component").distinct(), folder, "visits")
    visitors = visits.where("component <> home")
    pairs = _blocks(visits.join(sets, "node"), "rights").join(_blocks(visitors.join(sets, "node"), "lefts"), "home")
    second = connected_components(_linked(pairs, percent), f"{folder}/second")
    second = second.select(F.col("node").alias("component"), F.col("component").alias("joined"))

    nodes = first.unionByName(
        second.select(F.col("component").alias("node"), "component").join(first, "node", "left_anti")
    )
    return nodes.join(second, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the documents reachable over links, itself
    included, and ``kept`` marks the document that has it.  Null texts and texts without
    words have no shingles, link with nothing and are kept.  Repeated rows are copies of
    each other and share the verdict.  Documents without an id take part; where a whole
    group has none, ``component_id`` is null and ``kept`` true.
    """
    n, folder = similarity.shingle, run_folder(docs.sparkSession, "near_duplicates")
    slim = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_string"))
    slim = slim.select("_id", row_key("_id", "_string").alias("_row"), F.col("_string").cast("binary").alias("_text"))
    results = {"n_shingles": "long", "node": "long", "bands": "array<long>"}
    sketches = stored(map_values(slim, "_text", results, lambda: _sketch(n)), folder, "sketches")

    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("_id").alias("_first"), F.min("_row").alias("_row"))
    nodes = stored(nodes, folder, "nodes")
    bands = sketches.join(nodes, ["node", "_row"]).select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(bands.join(shared.select("band", "low").hint("merge"), "band").distinct(), folder, "members")
    wanted = stored(nodes.join(members.select("node").distinct(), "node").select("node", "_row"), folder, "wanted")
    # Merge joins: neither shared bands nor the texts to compare have a bound on their size.
    texts = slim.join(wanted.hint("merge"), "_row").select("node", "_text")
    sets = stored(map_values(texts, "_text", {"shingles": "binary"}, lambda: lambda t: (shingle_set(t, n).tobytes(),)), folder, "sets")
    linked = stored(_components(members, sets, similarity.percent, folder), folder, "components")

    placed = nodes.join(linked, "node", "left").select("node", "_first", F.coalesce("component", "node").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    groups = placed.join(lowest, "component").select("node", "component_id")
    found = sketches.join(groups, "node", "left").withColumn(
        "component_id", F.when(F.col("node").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    )
    return found.select(
        F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document, with all its columns, of each group of near copies; the others stay.

    Of a group the document with the smallest id stays, once if its row is repeated.
    Documents without words stay too, repeated rows among them once.
    """
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    found = near_duplicates(keyed.select("_row", text_col), similarity, id_col="_row", text_col=text_col)
    order = keyed.select("_row", F.col(id_col).alias("_id")).join(found.select("_row", "component_id"), "_row")
    first = order.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first"))
    return keyed.join(first.select(F.col("first._row").alias("_row")), "_row").dropDuplicates(["_row"]).select(*docs.columns)
