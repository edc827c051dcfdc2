"""Feed jobs against a line-by-line JSON reading of the whole feed table."""

import json
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.plans import feed as feed_jobs


def _load(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _point(post):
    c = post.get("coordinates")
    arr = c.get("coordinates") if isinstance(c, dict) else None
    if isinstance(arr, list) and len(arr) == 2 and all(_num(x) is not None for x in arr):
        return _num(arr[0]), _num(arr[1])
    return None, None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_dir):
    path = os.path.join(data_dir, request.param)
    rows = spark.read.parquet(os.path.join(path, "feed_lines.parquet")).select("seq", "value").collect()
    return path, rows


def test_parse_posts(spark, lines):
    folder, rows = lines
    expected = []
    for seq, value in rows:
        post = _load(value)
        if post is None or not isinstance(post.get("text"), str):
            continue
        user = post.get("user") if isinstance(post.get("user"), dict) else {}
        lon, lat = _point(post)
        expected.append((seq, post.get("id"), post["text"], post.get("lang"), post.get("created_at"),
                         user.get("id"), lon, lat))
    got = [(r["seq"], r["id"], r["text"], r["lang"], r["created_at"], r["user_id"], r["lon"], r["lat"])
           for r in feed_jobs.parse_posts(spark, folder).collect()]
    assert sorted(got) == sorted(expected)


def test_geo_messages(spark, lines):
    folder, rows = lines
    expected = []
    for seq, value in rows:
        post = _load(value)
        if post is None or not isinstance(post.get("text"), str) or post.get("coordinates") is None:
            continue
        expected.append((seq, post["text"], *_point(post)))
    got = [tuple(r) for r in feed_jobs.geo_messages(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)


def test_project_post_fields(spark, lines):
    folder, rows = lines
    expected = {}
    for seq, value in rows:
        obj = _load(value)
        if obj is None or any(k.startswith("er") for k in obj):
            continue
        label = obj.get("label")
        expected[seq] = (obj.get("id"), obj.get("text") if isinstance(obj.get("text"), str) else None,
                         label if isinstance(label, int) and not isinstance(label, bool) else None,
                         obj.get("lang") if isinstance(obj.get("lang"), str) else None)
    got = {r["seq"]: (r["id"], r["text"], r["label"], r["lang"]) for r in
           feed_jobs.project_post_fields(spark, folder).collect()}
    assert got == expected


def _strict_load(value):
    def reject(constant):
        raise ValueError(constant)

    try:
        obj = json.loads(value, parse_constant=reject)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10, 10**12), st.floats(allow_nan=False, allow_infinity=False),
              st.text(alphabet=st.sampled_from(list("ab \"\\\n") + ["é", "😀"]), max_size=6)),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["id", "text", "x"]), inner, max_size=3),
    max_leaves=6,
)
post_objects = st.fixed_dictionaries(
    {},
    optional={"id": json_values, "text": json_values, "lang": json_values, "created_at": json_values,
              "user": st.fixed_dictionaries({}, optional={"id": json_values}),
              "coordinates": st.fixed_dictionaries({}, optional={"coordinates": st.lists(json_values, max_size=3)})},
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(post_objects, st.sampled_from(["", " ", " x", "\\n", "'"])), min_size=1, max_size=8))
def test_parse_posts_on_generated_lines(spark, objects):
    from pyspark.sql import functions as F

    from postlens.sources import feed

    # Made-up feed lines: JSON objects of mixed field types, some followed by junk
    # and some rewritten with single quotes.
    lines = []
    for seq, (obj, tail) in enumerate(objects):
        text = json.dumps(obj)
        text = text.replace('"', "'") if tail == "'" else text + tail.replace("\\n", "\n")
        lines.append((seq, text))
    df = spark.createDataFrame(lines, "seq long, value string").withColumn("received_at", F.current_timestamp())
    got = sorted((r["seq"], r["id"], r["text"], r["lang"], r["user_id"], r["lon"], r["lat"])
                 for r in feed.parse_posts(df).collect())
    expected = []
    for seq, value in lines:
        post = _strict_load(value)
        if post is None or not isinstance(post.get("text"), str):
            continue
        pid = post.get("id")
        pid = pid if isinstance(pid, int) and not isinstance(pid, bool) else None
        user = post.get("user") if isinstance(post.get("user"), dict) else {}
        uid = user.get("id")
        uid = uid if isinstance(uid, int) and not isinstance(uid, bool) else None
        lang = post.get("lang") if isinstance(post.get("lang"), str) else None
        expected.append((seq, pid, post["text"], lang, uid, *_point(post)))
    assert got == sorted(expected)
