"""Per-author fake shares and story timelines against brute-force recounts."""

from collections import defaultdict

from pyspark.sql import functions as F

from postlens.functions.dates import created_time
from postlens.plans import classifiers, clusters
from postlens.sources.tables import read_current_posts, read_geotagged_posts


def test_fake_share_by_author_recounts(spark, sf001):
    got = {r["user_id"]: (r["n_posts"], r["n_fake"]) for r in classifiers.fake_share_by_author(spark, sf001).collect()}
    scored = {r["id"]: r["label"] for r in classifiers.score_posts(spark, sf001).collect()}
    posts = read_current_posts(spark, sf001, ["id", "text", "user"]).where(F.col("text").isNotNull()).collect()
    expected = defaultdict(lambda: [0, 0])
    for p in posts:
        uid = p["user"]["id"] if p["user"] else None
        expected[uid][0] += 1
        expected[uid][1] += scored[p["id"]]
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_story_timeline_covers_every_post(spark, sf001):
    rows = clusters.story_timeline(spark, sf001, k=4).collect()
    assert sum(r["n"] for r in rows) == read_geotagged_posts(spark, sf001).count()
    assert {r["cluster"] for r in rows} <= set(range(4))


def test_genuine_recent_stories_window(spark, sf001):
    from postlens.plans import clusters as cluster_jobs

    created = read_current_posts(spark, sf001, ["id", "text", "created_at"]).select(
        created_time(F.col("created_at")).alias("c")
    )
    end = created.agg(F.max("c")).first()[0]
    rows = cluster_jobs.genuine_recent_stories(spark, sf001, end=end, k=4).collect()
    assert rows
    assert len({r["id"] for r in rows}) == len(rows)
    scored = {r["id"]: r["label"] for r in classifiers.score_posts(spark, sf001).collect()}
    for r in rows:
        assert 0 <= (end - r["created"]).total_seconds() <= 24 * 3600
        assert scored[r["id"]] == 0
        assert 0 <= r["cluster"] < 4


def test_hashtag_trends_recount(spark, sf001):
    from postlens.plans import posts as post_jobs

    got = {(r["day"], r["rank"]): (r["hashtag"], r["n_posts"]) for r in post_jobs.hashtag_trends(spark, sf001, 3).collect()}
    toks = {r["id"]: r["tokens"] for r in post_jobs.social_tokens(spark, sf001).collect()}
    days = {r["id"]: r["day"] for r in read_current_posts(spark, sf001, ["id", "created_at"]).select(
        "id", F.to_date(created_time(F.col("created_at"))).alias("day")).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for i, t in toks.items():
        for tag in {x for x in t if x.startswith("#")}:
            counts[days[i]][tag] += 1
    expected = {}
    for day, tags in counts.items():
        for rank, (tag, n) in enumerate(sorted(tags.items(), key=lambda kv: (-kv[1], kv[0]))[:3], start=1):
            expected[(day, rank)] = (tag, n)
    assert got == expected


def test_post_density_sums(spark, sf001):
    from postlens.plans import posts as post_jobs

    rows = post_jobs.post_density(spark, sf001, 10.0).collect()
    assert sum(r["n_posts"] for r in rows) == read_geotagged_posts(spark, sf001).count() + \
        read_current_posts(spark, sf001, ["id", "text", "coordinates"]).where("text is null").join(
            post_jobs.filter_bbox(spark, sf001, (-1e9, -1e9, 1e9, 1e9)), "id").count()
    assert all(r["west"] % 10 == 0 and r["south"] % 10 == 0 for r in rows)
