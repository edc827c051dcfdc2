"""Find benchmark passages in a corpus with a positional index of its rare words.

Every window of an item is probed by its rarest words.  The index holds the positions
of those words in all documents; subtracting a word's offset in the item turns each
posting into the place where the item would start.  Where the lists of two words agree
on a place, the words around it are compared one by one, which gives exact phrase
matches.  Two probes that nearly agree are a proximity match.

All steps are DataFrame operations.  The benchmark side of the joins on words is
broadcast in passes of bounded size.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import row_key, run_folder, stored

# What stands between words: ASCII other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
# Probes agree nearly when their distance differs by at most this many words from the item's.
SLACK = 5
# Benchmark words that one pass over the documents looks for.
PASS_WORDS = 100_000


def words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only); none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    # A text that begins or ends between words has an empty part there.
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN), ""), F.array().cast("array<string>"))


def _postings(tokens: DataFrame, terms: DataFrame, reduce_pass) -> DataFrame:
    """Join ``tokens`` with the distinct benchmark words ``terms(term, ...)`` in bounded passes."""
    passes = -(-terms.select("term").distinct().count() // PASS_WORDS)
    part = F.pmod(F.xxhash64("term"), F.lit(max(1, passes)))
    found = [reduce_pass(tokens.join(F.broadcast(terms.where(part == i)), "term")) for i in range(max(1, passes))]
    return reduce(DataFrame.unionByName, found)


def _probes(items: DataFrame, counts: DataFrame) -> DataFrame:
    """``term, item, at``: the two rarest words of every window of every item.

    A window with a word that no document has cannot occur and needs no probe.
    """
    placed = items.select("item", F.posexplode("item_words").alias("at", "term")).join(counts, "term", "left")
    ranked = placed.groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("w")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    windows = ranked.select("item", "w", F.explode(starts).alias("s")).select(
        "item",
        F.array_sort(F.transform(F.slice("w", F.col("s"), WINDOW), lambda x: F.struct(x["count"], x["at"], x["term"]))).alias("w"),
    )
    alive = windows.where(F.col("w")[0]["count"] > 0)
    return alive.select("item", F.explode(F.slice("w", 1, 2)).alias("p")).select("p.term", "item", "p.at").distinct()


def _run(ours: Column, theirs: Column) -> Column:
    """How many leading words two lists share."""
    differs = F.array_position(F.zip_with(ours, theirs, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.size(ours)).otherwise(differs - 1).cast("int")


def _before(words: Column, at: Column) -> Column:
    n = F.least(at, F.lit(WINDOW - 1))
    return F.reverse(F.slice(words, at - n + 1, n))


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``documents``, ``phrases`` and ``near``.

    ``documents`` has ``_row, <id>, n_words`` for every document; ``_row`` keys its
    content, so repeated rows share their matches.  ``phrases`` has ``_row, item_id,
    start, end``: word positions (end exclusive) of runs made of whole windows of 10
    consecutive item words, or of a shorter item as a whole.  ``near`` has ``_row,
    item_id`` where two probes of an item lie within ``SLACK`` words of their distance
    in the item.  Null and empty texts have no words and no matches; empty tables give
    empty results.
    """
    folder = run_folder(docs.sparkSession, "benchmark_index")
    raw = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    raw = raw.select("_id", row_key("_id", "_text").alias("_row"), "_text")
    texts = raw.select("_id", "_row", words(F.col("_text")).alias("words"))
    items = benchmark.select(F.col(item_col).alias("item_id"), words(F.col(item_text_col)).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "item_words"))
    items = stored(items, folder, "items")

    # The outer form keeps Spark from splitting each text twice to drop empty ones first.
    tokens = texts.select("_row", F.posexplode_outer("words").alias("pos", "term"))
    terms = items.select(F.explode("item_words").alias("term")).distinct()
    counts = stored(_postings(tokens.select("term"), terms, lambda t: t.groupBy("term").count()), folder, "counts")
    probes = stored(_probes(items, counts), folder, "probes")
    postings = stored(_postings(tokens, probes, lambda t: t.select("_row", "item", "at", "pos")), folder, "postings")

    placed = postings.withColumn("start", F.col("pos") - F.col("at"))
    lengths = items.select("item", "item_id", "item_words")
    agreed = placed.groupBy("_row", "item", "start").agg(F.collect_set("at").alias("ats")).withColumn("probes", F.size("ats"))
    agreed = agreed.join(lengths.select("item", F.size("item_words").alias("n")), "item").where("probes >= least(2, n)")
    places = agreed.groupBy("_row").agg(F.collect_list(F.struct("item", "start", "ats")).alias("places"))
    # Whole texts meet their places; only texts that have some are split into words again.
    found = raw.select("_row", "_text").join(stored(places, folder, "places"), "_row")
    found = found.select("_row", words(F.col("_text")).alias("words"), "places")
    found = found.select("_row", "words", F.explode("places").alias("p"))
    around = found.select("_row", "words", "p.item", "p.start", F.explode("p.ats").alias("at")).join(lengths, "item")
    pos = F.col("start") + F.col("at")
    left = _run(_before(F.col("item_words"), F.col("at")), _before(F.col("words"), pos))
    right = _run(F.slice("item_words", F.col("at") + 2, WINDOW - 1), F.slice("words", pos + 2, WINDOW - 1))
    runs = around.select(
        "_row", "item_id", (pos - left).alias("start"), (pos + right + 1).alias("end"),
        F.least(F.lit(WINDOW), F.size("item_words")).alias("whole"),
    )
    phrases = stored(runs.where("end - start >= whole").select("_row", "item_id", "start", "end").distinct(), folder, "phrases")

    near = placed.groupBy("_row", "item").agg(F.sort_array(F.collect_set(F.struct("start", "at"))).alias("p"))
    close = F.exists(
        F.arrays_zip(F.slice("p", 1, F.size("p") - 1).alias("a"), F.slice("p", 2, F.size("p")).alias("b")),
        lambda x: (x["b"]["start"] - x["a"]["start"] <= SLACK) & (x["a"]["at"] != x["b"]["at"]),
    )
    near = near.where(F.size("p") > 1).where(close).join(lengths, "item").select("_row", "item_id").distinct()
    documents = texts.select("_row", F.col("_id").alias(id_col), F.size("words").cast("long").alias("n_words"))
    return documents, phrases, near


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """Per document: words, words inside benchmark phrases, and the items found.

    ``items_sha256`` digests the found item ids (as strings, sorted, comma-joined) and
    ``n_near_items`` counts items with a proximity match, exact ones included.
    """
    documents, phrases, near = find_benchmark(docs, benchmark, **columns)
    hit = phrases.select("_row", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).distinct()
    hits = hit.groupBy("_row").agg(F.count("*").alias("n_hit"))
    ids = phrases.groupBy("_row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    close = near.groupBy("_row").agg(F.count("*").alias("n_near_items"))
    found = documents.join(hits.join(ids, "_row"), "_row", "left").join(close, "_row", "left")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return found.select(
        *[c for c in documents.columns if c != "_row"],
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark phrase."""
    _, phrases, _ = find_benchmark(docs, benchmark, id_col=id_col, text_col=text_col)
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    return keyed.join(phrases.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)
