"""Tokens and cleaning of every archived post against a pure-Python reading of the rules."""

import os
import unicodedata

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.plans import posts as post_jobs

ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]
HANDLE = regex.compile(r"(?<![A-Za-z0-9_@])@[A-Za-z0-9_]{1,15}")
# Java's "." never matches these line terminators; runs of them are kept whole.
LINE_BREAKS = "\n\r\u0085\u2028\u2029"
PATTERN = regex.compile(
    r"https?://[^ \t\n\x0B\f\r]+|[A-Za-z0-9_.+-]+@[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)+|[:;=]-?[()dDpP]|-+>"
    r"|#[\p{L}\p{N}_]+|\p{L}+(?:['_-]\p{L}+)+|[0-9]+(?:[.,:/-][0-9]+)+|[\p{L}\p{N}_]+|\.{2,}|[^ \t\n\x0B\f\r]",
    regex.VERSION1,
)


def reduce_runs(text):
    out, run_char, run = [], None, 0
    for ch in text:
        if ch == run_char and ch not in LINE_BREAKS:
            run += 1
        else:
            run_char, run = ch, 1
        if run <= 3 or ch in LINE_BREAKS:
            out.append(ch)
    return "".join(out)


def social_tokens(text):
    for entity, char in ENTITIES:
        text = text.replace(entity, char)
    text = reduce_runs(HANDLE.sub(" ", text))
    return [m.group(0).lower() for m in PATTERN.finditer(text)]


def normalize(text):
    return regex.sub(r"\p{White_Space}+", " ", text.lower()).strip(" ")


def fold(text):
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_social_tokens(spark, folder):
    texts = {r["id"]: r["text"] for r in post_jobs._texts(spark, folder).collect()}
    got = {r["id"]: r["tokens"] for r in post_jobs.social_tokens(spark, folder).collect()}
    bad = [i for i, t in texts.items() if got[i] != social_tokens(t)]
    assert not bad, (texts[bad[0]], got[bad[0]], social_tokens(texts[bad[0]]))


def test_clean_corpus(spark, folder):
    texts = {r["id"]: r["text"] for r in post_jobs._texts(spark, folder).collect()}
    expected = {}
    for i, t in texts.items():
        toks = social_tokens(fold(normalize(t)))
        if not toks:
            continue
        if toks[0] == "rt":
            toks = toks[2:]
        expected[i] = " ".join(toks)
    got = {r["id"]: r["clean_text"] for r in post_jobs.clean_corpus(spark, folder).collect()}
    assert got == expected


def test_value_jobs(spark, folder):
    texts = {r["id"]: r["text"] for r in post_jobs._texts(spark, folder).collect()}
    for job, rule in [(post_jobs.ascii_fold, fold), (post_jobs.reduce_lengthening, reduce_runs),
                      (post_jobs.normalize_text, normalize)]:
        got = {r["id"]: r["value"] for r in job(spark, folder).collect()}
        assert got == {i: rule(t) for i, t in texts.items()}, job.__name__


def test_strip_retweet_and_stages(spark, folder):
    texts = {r["id"]: r["text"] for r in post_jobs._texts(spark, folder).collect()}
    got = {r["id"]: r["tokens"] for r in post_jobs.strip_retweet(spark, folder).collect()}
    for i, t in texts.items():
        toks = social_tokens(t)
        assert got[i] == (toks[2:] if toks and toks[0] == "rt" else toks)
    for r in post_jobs.clean_corpus_stages(spark, folder).collect():
        assert r["normalized"] == normalize(texts[r["id"]])
        assert r["folded"] == fold(r["normalized"])
        assert r["kept"] == (len(r["tokens"]) > 0)


token_text = st.text(
    alphabet=st.sampled_from(list("aZ9_ .,:;=-()>#@/'&") + ["é", "ß", "😀", "\t", "\n", "…", "٣", "ـ", "ｱ"]),
    max_size=30,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(token_text, min_size=1, max_size=10))
def test_social_tokens_on_generated_text(spark, texts):
    from pyspark.sql import functions as F

    from postlens.functions import text as tx

    # Made-up texts mixing the characters the token rules treat specially.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tx.social_tokens(F.col("t"))).collect()]
    assert got == [social_tokens(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab_9@ .\n!") + ["é"]), max_size=40), min_size=1, max_size=10))
def test_handles_and_runs_on_generated_text(spark, texts):
    from pyspark.sql import functions as F

    from postlens.functions import text as tx

    # Made-up texts dense in @ signs, word characters and repeated characters.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(tx.strip_handles(F.col("t")).alias("h"), tx.reduce_lengthening(F.col("t")).alias("r")).collect()
    assert [r["h"] for r in got] == [HANDLE.sub(" ", t) for t in texts]
    assert [r["r"] for r in got] == [reduce_runs(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(
    list("aB \t\n\r\x0b\x0c") + ["\x1c", "\x1f", " ", "　", " ", "\u0085", "​", "İ", "Σ", "ﬁ", "…", "™",
                                 "é", "😀", "①"]), max_size=25), min_size=1, max_size=10))
def test_normalize_and_fold_on_generated_text(spark, texts):
    from pyspark.sql import functions as F

    from postlens.functions import text as tx

    # Made-up texts with Unicode white space, ligatures, compatibility characters and emoji.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(tx.normalize_text(F.col("t")).alias("n"), tx.ascii_fold(F.col("t")).alias("a")).collect()
    assert [r["n"] for r in got] == [normalize(t) for t in texts]
    assert [r["a"] for r in got] == [fold(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.sampled_from(list("RrTt @:aB!. \n#") + ["é", "😀", "…", "&amp;", "&lt;"]), max_size=16)
                .map("".join), min_size=1, max_size=10))
def test_clean_corpus_on_generated_text(spark, texts):
    from postlens.operators import corpus

    # Made-up posts built from retweet markers, handles, punctuation and entities.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r["id"]: r["clean_text"] for r in corpus.clean_corpus(df).collect()}
    expected = {}
    for i, t in enumerate(texts):
        toks = social_tokens(fold(normalize(t)))
        if toks:
            expected[i] = " ".join(toks[2:] if toks[0] == "rt" else toks)
    assert got == expected
