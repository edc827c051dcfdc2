"""Text cleaning: the documented cleaning cases and the laws of each step."""

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators import corpus

# Cleaning cases, made up for the test: raw post text -> cleaned training text
# (None: the post is dropped).
CLEAN_CASES = [
    ("RT @bob: Big   News", "big news"),
    ("rt hello world", "world"),
    ("RT @bob:", ""),
    ("@bob", None),
    ("😀", None),
    ("wow RT @bob: hi", "wow rt : hi"),
    ("Café I’m here…", "cafe im here ..."),
    ("Sooooo good!!!!!", "sooo good ! ! !"),
    ("1000000 views", "1000 views"),
    ("Q&amp;A :-) #Tag https://example.com/x", "q & a :-) #tag https://example.com/x"),
    ("I'm at a@example.com", "i'm at a@example.com"),
]


def test_clean_corpus_cases(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CLEAN_CASES)]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r["id"]: r["clean_text"] for r in corpus.clean_corpus(df).collect()}
    for i, (_, expected) in enumerate(CLEAN_CASES):
        assert got.get(i) == expected, CLEAN_CASES[i]


def _one(spark, fn, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  A\tB\n\nC 　D  ", "a b c d"),
        ("  \t", ""),
        ("ÉTÉ", "été"),
    ],
)
def test_normalize_text(spark, raw, expected):
    assert _one(spark, tx.normalize_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("café", "cafe"), ("…", "..."), ("™", "TM"), ("I’m 😀", "Im "), ("plain ASCII", "plain ASCII")],
)
def test_ascii_fold(spark, raw, expected):
    assert _one(spark, tx.ascii_fold, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("@bob hi", "  hi"),
        ("hi @bob!", "hi  !"),
        ("mail a@example.com", "mail a@example.com"),
        ("x@@bob", "x@@bob"),
        ("@abcdefghijklmnopq", " pq"),
    ],
)
def test_strip_handles(spark, raw, expected):
    assert _one(spark, tx.strip_handles, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("sooooo", "sooo"), ("!!!!!", "!!!"), ("1000000", "1000"), ("aaAA", "aaAA"), ("\n\n\n\n", "\n\n\n\n")],
)
def test_reduce_lengthening(spark, raw, expected):
    assert _one(spark, tx.reduce_lengthening, raw) == expected


def test_strip_retweet(spark):
    df = spark.createDataFrame(
        [(["rt", "hello", "world"],), (["rt"],), (["wow", "rt", "x"],), ([],)], "t array<string>"
    )
    got = [r["v"] for r in df.select(tx.strip_retweet(F.col("t")).alias("v")).collect()]
    assert got == [["world"], [], ["wow", "rt", "x"], []]


def test_social_tokens(spark):
    got = _one(spark, tx.social_tokens, "RT @bob: Q&amp;A :-) #Tag https://example.com/x I'm 3.5 ...")
    assert got == ["rt", ":", "q", "&", "a", ":-)", "#tag", "https://example.com/x", "i'm", "3.5", "..."]


def test_whitespace_tokens(spark):
    got = _one(spark, tx.whitespace_tokens, "A  b\tC d\r\n")
    assert got == ["a", "b", "c d"]


texts = st.text(alphabet=st.sampled_from(list(string.printable) + ["é", "…", " ", "😀", "’", "ß"]), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_text_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = df.select(
        tx.normalize_text("t").alias("n"), tx.reduce_lengthening("t").alias("r"), tx.ascii_fold("t").alias("a")
    )
    twice = once.select(
        "n", "r", "a",
        tx.normalize_text("n").alias("n2"), tx.reduce_lengthening("r").alias("r2"), tx.ascii_fold("a").alias("a2"),
    )
    for row in twice.collect():
        assert row["n"] == row["n2"]
        assert row["r"] == row["r2"]
        assert row["a"] == row["a2"]
        assert all(ord(c) < 128 for c in row["a"])


def test_clean_text_law(spark, sf001):
    from postlens.plans import posts

    bad = posts.clean_corpus(spark, sf001).where(F.col("clean_text").rlike(r"[A-Z\t\n\r]|[^\x00-\x7F]"))
    assert bad.count() == 0


def test_whitespace_tokens_keeping_empty_pieces(spark):
    df = spark.createDataFrame([("A  b ",), ("   ",), (" x",)], "t string")
    got = [r[0] for r in df.select(tx.whitespace_tokens(F.col("t"), keep_empty=True)).collect()]
    assert got == [["a", "", "b"], [], ["", "x"]]
