"""Feed parsing, lookup responses, filters and subscriptions."""

import datetime
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.operators import filters
from postlens.plans import posts as post_jobs
from postlens.sources import feed
from postlens.sources.tables import WIDE_BOX, with_point

# Made-up feed lines covering the awkward cases of a live feed.
FEED = [
    (1, ""),
    (2, '{"id": 5, "text": "cut off'),
    (3, '{"delete": {"status": {"id": 1}}}'),
    (4, '{"errors": [{"code": 63}]}'),
    (5, '{"id": 6, "lang": "en"}'),
    (6, '{"id": 7, "text": null}'),
    (7, json.dumps({"id": 8, "text": "café \n two", "lang": "fr",
                    "coordinates": {"type": "Point", "coordinates": [-130.0, 50.0]}, "extra": 1})),
    (8, json.dumps({"id": 8, "text": "café \n two", "lang": "fr",
                    "coordinates": {"type": "Point", "coordinates": [-130.0, 50.0]}, "extra": 1})),
    (9, json.dumps({"id": 9, "text": "no point", "coordinates": None, "user": {"id": 3, "screen_name": "x"}})),
    (10, '{"error_like": 1, "id": 10, "text": "x"}'),
    (11, '{"id": 12, "text": 12}'),
    (12, '{"id": "13", "text": "typed", "lang": 5}'),
    (13, '{"id": 14, "text": "trailing"} extra'),
]


def _lines(spark):
    return spark.createDataFrame(
        [(s, v) for s, v in FEED], "seq long, value string"
    ).withColumn("received_at", F.current_timestamp())


def test_parse_posts_skips_non_posts(spark):
    got = {r["seq"]: r for r in feed.parse_posts(_lines(spark)).collect()}
    assert sorted(got) == [7, 8, 9, 10, 12]
    assert got[12]["id"] is None and got[12]["lang"] is None and got[12]["text"] == "typed"
    assert got[7]["text"] == "café \n two" and got[7]["lon"] == -130.0 and got[7]["lat"] == 50.0
    assert got[9]["user_id"] == 3 and got[9]["lon"] is None


def test_geo_messages(spark):
    got = feed.geo_messages(_lines(spark)).orderBy("seq").collect()
    assert [(r["seq"], r["lon"], r["lat"]) for r in got] == [(7, -130.0, 50.0), (8, -130.0, 50.0)]
    msg = feed.geo_message_json(feed.geo_messages(_lines(spark))).first()["value"]
    assert json.loads(msg) == {"text": "café \n two", "coordinates": {"type": "Point", "coordinates": [-130.0, 50.0]}}


def test_filter_available_and_fields(spark):
    available = sorted(r["seq"] for r in feed.filter_available(_lines(spark)).collect())
    assert available == [3, 5, 6, 7, 8, 9, 11, 12]
    fields = feed.project_post_fields(_lines(spark))
    assert fields.columns == ["seq", *feed.KEPT_FIELDS]
    row = fields.where("seq = 5").first()
    assert row["id"] == 6 and row["text"] is None and row["label"] is None


def test_preview_orders_by_id_then_seq(spark):
    got = [(r["id"], r["seq"]) for r in feed.preview_posts(_lines(spark), 3).collect()]
    assert got == [(8, 7), (8, 8), (9, 9)]


def test_bbox_edges_inclusive(spark):
    # Made-up points on and just outside the box edges.
    pts = [(1, -130.0, -20.0), (2, 100.0, 50.0), (3, 100.0001, 0.0), (4, None, None), (5, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "id long, lon double, lat double")
    got = sorted(r["id"] for r in filters.filter_bbox(df, WIDE_BOX).collect())
    assert got == [1, 2, 5]


def test_subscription_matches_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in post_jobs.subscription_matches(spark, sf001).collect())
    current = with_point(
        post_jobs.read_current_posts(spark, sf001, ["id", "lang", "text", "coordinates"])
    ).collect()
    subs = spark.read.parquet(os.path.join(sf001, "subscriptions.parquet")).collect()
    expected = []
    for s in subs:
        for p in current:
            lang_ok = s["lang"] is None or (p["lang"] is not None and p["lang"] == s["lang"])
            conds = []
            if None not in (s["west"], s["south"], s["east"], s["north"]):
                conds.append(p["lon"] is not None and s["west"] <= p["lon"] <= s["east"]
                             and s["south"] <= p["lat"] <= s["north"])
            if s["track"] is not None:
                conds.append(p["text"] is not None and s["track"] in p["text"])
            if lang_ok and (any(conds) if conds else True):
                expected.append((s["sub_id"], p["id"]))
    assert got == sorted(expected)


def test_current_archive_keeps_latest_copy(spark):
    from pyspark.sql import Row

    from postlens.sources.tables import current_posts

    # Made-up archive rows: two fetches of one post and a post without text.
    rows = [Row(id=1, text="old", fetched_at=1), Row(id=1, text="new", fetched_at=2), Row(id=2, text=None, fetched_at=1)]
    df = spark.createDataFrame(rows).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    got = {r["id"]: r["text"] for r in current_posts(df, ["id", "text"]).collect()}
    assert got == {1: "new", 2: None}


def test_subscriptions_in_several_passes_match_one_pass(spark, sf001, monkeypatch):
    posts = with_point(post_jobs.read_current_posts(spark, sf001, ["id", "lang", "text", "coordinates"]))
    subs = spark.read.parquet(os.path.join(sf001, "subscriptions.parquet"))
    one = sorted(tuple(r) for r in filters.subscription_matches(subs, posts).collect())
    monkeypatch.setattr(filters, "SUBSCRIPTIONS_PER_PASS", 2)
    several = sorted(tuple(r) for r in filters.subscription_matches(subs, posts).collect())
    assert one == several and one


def test_hot_post_id_keeps_its_latest_copy(spark):
    from postlens.sources.tables import current_posts

    # Made-up archive: one post fetched 300 times (most rows), others once.
    rows = [(1, f"copy {i}", i) for i in range(300)] + [(2, "other", 0), (3, "third", 5)]
    df = spark.createDataFrame(rows, "id long, text string, fetched_at long").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp")).repartition(8)
    got = {r["id"]: r["text"] for r in current_posts(df, ["id", "text"]).collect()}
    assert got == {1: "copy 299", 2: "other", 3: "third"}


coordinate = st.one_of(st.none(), st.sampled_from([-130.0, -20.0, 0.0, 50.0, 100.0]), st.floats(-180, 180))
subscription = st.fixed_dictionaries({
    "sub_id": st.integers(1, 10**6), "lang": st.sampled_from([None, "en", "es"]),
    "west": coordinate, "south": coordinate, "east": coordinate, "north": coordinate,
    "track": st.sampled_from([None, "#", "rain", ""]),
})
post = st.tuples(st.sampled_from([None, "en", "es"]), st.sampled_from([None, "", "rain #x", "dry"]), coordinate, coordinate)


@settings(max_examples=30, deadline=None)
@given(st.lists(subscription, min_size=1, max_size=5, unique_by=lambda s: s["sub_id"]),
       st.lists(post, min_size=1, max_size=12))
def test_subscription_rule_on_generated_input(spark, subs, posts):
    # Made-up subscriptions and posts, with points on box edges and missing fields.
    sdf = spark.createDataFrame(subs, "sub_id long, lang string, west double, south double, east double, "
                                      "north double, track string")
    pdf = spark.createDataFrame([(i, *p) for i, p in enumerate(posts)],
                                "id long, lang string, text string, lon double, lat double")
    got = sorted(tuple(r) for r in filters.subscription_matches(sdf, pdf).collect())
    expected = []
    for s in subs:
        for i, (lang, text, lon, lat) in enumerate(posts):
            lang_ok = s["lang"] is None or lang == s["lang"]
            conds = []
            if None not in (s["west"], s["south"], s["east"], s["north"]):
                conds.append(lon is not None and lat is not None and s["west"] <= lon <= s["east"]
                             and s["south"] <= lat <= s["north"])
            if s["track"] is not None:
                conds.append(text is not None and s["track"] in text)
            if lang_ok and (any(conds) if conds else True):
                expected.append((s["sub_id"], i))
    assert got == sorted(expected)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=1,
                max_size=25),
       st.lists(st.tuples(st.integers(1, 8), st.sampled_from([0, 1, 2, None])), min_size=1, max_size=12))
def test_hydration_on_generated_archive(spark, fetches, labels):
    from postlens.operators import corpus

    # Made-up archive fetches and label rows.  Fetches equal in id and time are copies,
    # so a repeated (id, time) repeats the first fetch's text.
    seen, unique_rows = {}, []
    for pid, ts, text in fetches:
        text = seen.setdefault((pid, ts), f"{text}-{pid}-{ts}" if text else None)
        unique_rows.append((pid, text, ts))
    latest = {}
    for pid, text, ts in unique_rows:
        if pid not in latest or ts > latest[pid][0]:
            latest[pid] = (ts, text)
    archive = spark.createDataFrame(unique_rows, "id long, text string, ts long").select(
        "id", "text", F.col("ts").cast("timestamp").alias("fetched_at"), F.lit("en").alias("lang"),
        F.struct(F.lit(1).cast("long").alias("id"), F.lit("u").alias("screen_name")).alias("user"))
    label_list = spark.createDataFrame([(i, lab, "list") for i, lab in labels], "id long, label int, list_name string")
    got = sorted((r["id"], r["label"], r["text"]) for r in corpus.hydrate_labels(label_list, archive).collect())
    expected = sorted((i, lab, latest[i][1]) for i, lab in labels if lab in (0, 1) and i in latest)
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["politics", "products", "weather", "Weather", "nope"]), max_size=6))
def test_union_corpora_is_a_bag_union(spark, names):
    from collections import Counter

    from postlens.operators import corpus

    # Made-up topical rows, one with null text.
    rows = [(0, "politics", "a"), (1, "products", "b"), (2, "products", None), (3, "weather", "c")]
    df = spark.createDataFrame(rows, "row_no long, corpus string, text string")
    got = Counter(tuple(r) for r in corpus.union_corpora(df, names).collect())
    expected = Counter(r for name in names for r in rows if r[1] == name)
    assert got == expected


def test_responses_must_be_standard_json(spark):
    # Made-up lookup responses: single quotes and NaN are not JSON; duplicate keys are.
    lines = spark.createDataFrame(
        [(1, "{'id': 1}"), (2, '{"id": NaN}'), (3, '{"id": 1, "id": 2}'), (4, '  {"errors": []}  ')],
        "seq long, value string",
    )
    assert sorted(r["seq"] for r in feed.filter_available(lines).collect()) == [3]


def test_a_line_holds_one_object_and_nothing_else(spark):
    lines = ['{"text":"a"}{"text":"b"}', '{"text":"x","lang":"en"} x}', '{"text":"a"},{"text":"b"}', ' {"text":"good"} ']
    table = spark.createDataFrame(
        [(i, datetime.datetime(2026, 3, 2), v) for i, v in enumerate(lines)], "seq long, received_at timestamp, value string"
    )
    assert [r["text"] for r in feed.parse_posts(table).collect()] == ["good"]
    assert [r["seq"] for r in feed.filter_available(table).collect()] == [3]
