"""Writers: append semantics, partitions, and exact read-back."""

import os
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.plans import corpus as corpus_jobs
from postlens.sources import sinks

FLAT = ("id bigint, text string, created_at string, truncated boolean, lang string, user string, geo string, "
        "coordinates string, retweet_count bigint, favorite_count bigint, label int")


def test_sink_by_label_appends_and_reads_back(spark, sf001):
    rows = corpus_jobs.labelled_corpus(spark, sf001).persist()
    path = os.path.join(tempfile.mkdtemp(prefix="by-label-"), "csv")
    sinks.sink_by_label(rows, path)
    first = Counter(r["label"] for r in sinks.read_by_label(spark, path, FLAT).collect())
    sinks.sink_by_label(rows, path)
    back = sinks.read_by_label(spark, path, FLAT)
    second = Counter(r["label"] for r in back.collect())
    assert {k: 2 * v for k, v in first.items()} == second
    assert sorted(n for n in os.listdir(path) if n.startswith("label=")) == ["label=0", "label=1"]
    want = Counter((r["id"], r["text"]) for r in rows.collect())
    got = Counter((r["id"], r["text"]) for r in back.collect())
    assert got == Counter({k: 2 * v for k, v in want.items()})
    rows.unpersist()


def test_awkward_text_survives_csv(spark):
    # Made-up texts with quotes, commas, newlines, padding and an empty string.
    texts = ['say "hi", then\nleave', "  padded  ", "", None, "comma,comma", "tab\tend\r"]
    df = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "id bigint, text string, label int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "csv")
    sinks.sink_by_label(df, path)
    back = sinks.read_by_label(spark, path, "id bigint, text string, label int").collect()
    assert sorted((r["id"], r["text"]) for r in back) == sorted(enumerate(texts), key=lambda x: x[0])


def test_clean_text_round_trip(spark, sf001):
    rows = corpus_jobs.training_corpus(spark, sf001).drop("text").persist()
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "text")
    sinks.sink_clean_text(rows, path)
    back = Counter(tuple(r) for r in sinks.scan_text_corpus(spark, path).collect())
    assert back == Counter((r["label"], r["clean_text"]) for r in rows.collect())
    for label in (0, 1):
        for name in os.listdir(os.path.join(path, f"label={label}")):
            if name.startswith("part-"):
                with open(os.path.join(path, f"label={label}", name), "rb") as fh:
                    assert all(b < 128 for b in fh.read())
    rows.unpersist()


def test_labelled_union_counts(spark, sf001):
    out = corpus_jobs.labelled_union(spark, sf001)
    counts = Counter(r["label"] for r in out.collect())
    base = Counter(r["label"] for r in corpus_jobs.training_corpus(spark, sf001).collect())
    assert counts == {1.0: base[1], 0.0: base[0]}
    assert dict(out.dtypes) == {"label": "double", "clean_text": "string"}


def test_reading_one_label_prunes_the_other_partition(spark):
    # Made-up labelled rows.
    df = spark.createDataFrame([(1, "a", 0), (2, "b", 1)], "id bigint, text string, label int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "csv")
    sinks.sink_by_label(df, path)
    fake = sinks.read_by_label(spark, path, "id bigint, text string, label int").where("label = 1")
    plan = fake._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(label" in plan
    assert [r["id"] for r in fake.collect()] == [2]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(' ,"\n\r\ta\\') + ["é", "😀"]),
                                              max_size=10)), min_size=1, max_size=10))
def test_csv_round_trip_on_generated_text(spark, texts):
    # Made-up texts full of separators, quotes, line breaks and padding.
    df = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "id bigint, text string, label int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "csv")
    sinks.sink_by_label(df, path)
    back = sinks.read_by_label(spark, path, "id bigint, text string, label int").collect()
    assert sorted((r["id"], r["text"]) for r in back) == list(enumerate(texts))
