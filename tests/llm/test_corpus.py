"""Operators that compare documents with each other or with a benchmark, against brute force."""

import re
import string
from collections import Counter

from pyspark.sql import functions as F

from postlens.llm.benchmark_index import benchmark_overlap, drop_contaminated, words
from postlens.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _components(docs, n):
    sets, found = {}, {}
    for i, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
        found[i] = i
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != found[b]
            found[a] = found[b] = low
    return {i: (len(sets[i]), found[i]) for i in ids}


def test_near_duplicates_equal_brute_force(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    base = [f"w{i}" for i in range(60)]
    # Copies that drift from each other, so that some link only over others.
    docs += [(10_000 + k, " ".join(base[k:] + [f"n{j}" for j in range(k)])) for k in range(0, 30, 2)]
    docs += [(20_000, None), (20_001, ""), (20_002, "one"), (20_003, "ONE"), (20_004, "É"), (20_005, "é")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, component_id string")
    for n in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, Similarity(n)).collect()}
        assert got == _components(docs, n)
    kept = drop_near_duplicates(table.union(table.limit(3)))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in _components(docs, 5).items() if i == c)
    assert near_duplicates(table.limit(0)).count() == 0


def test_texts_are_split_between_words(spark):
    texts = [None, "", " ", "...", "One", "One,TWO", " é É 9x ", "a\x00b\x7fc@d[e`f{g", "😀 İx\n", "\u2003a\u00a0b"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string").select("i", words(F.col("text")).alias("words"))
    expected = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for i, t in enumerate(texts)}
    assert {r.i: r.words for r in found.collect()} == expected
    # Extracting words makes several objects for each of them.
    assert "regexp_extract_all" not in found._jdf.queryExecution().executedPlan().toString()


def test_benchmark_overlap_equals_brute_force(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    items += [(900, "Only three words"), (901, None), (902, "..."), (903, "the the the the the the the the the the the")]
    docs += [(5000, "x only, THREE words x only three words"), (5001, None), (5002, "the " * 30), (5002, "the " * 30)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    expected = Counter()
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        expected[i, len(words), len(hit), len(found)] += 1
    docs_table = spark.createDataFrame(docs, "doc_id long, text string")
    items_table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs_table, items_table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in got) == expected
    assert drop_contaminated(docs_table, items_table).count() == sum(n for k, n in expected.items() if not k[2])
    assert benchmark_overlap(docs_table, items_table.limit(0)).where("contaminated").count() == 0
