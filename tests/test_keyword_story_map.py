"""The story map of one keyword against a plain reading of its own clusters."""

import json

from postlens.plans import clusters
from postlens.plans.classifiers import score_posts
from postlens.sources.tables import read_geotagged_posts


def test_story_map_follows_its_clusters(spark, sf001, tmp_path):
    keyword, n, k = "rain", 300, 5
    markers = clusters.keyword_story_map(spark, sf001, keyword, n, k, str(tmp_path)).collect()
    posts = {r.id: r for r in read_geotagged_posts(spark, sf001).collect()}
    assert sorted(r.id for r in markers) == sorted(posts)[:n]
    labels = {r.id: r.label for r in score_posts(spark, sf001).collect()}
    matches = [sum(keyword in posts[r.id].text for r in markers if r.cluster == c) for c in range(k)]
    chosen = matches.index(max(matches))
    for r in markers:
        post = posts[r.id]
        assert (r.lat, r.lon, r.label) == (post.lat, post.lon, labels[r.id])
        near = "red" if keyword in post.text else "orange"
        assert r.color == (near if r.cluster == chosen else "blue")
        assert r.popup == f"{post.text} {{Cluster:{r.cluster}}}"
    features = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/layer").collect()]
    assert sorted((f["properties"]["id"], f["properties"]["color"]) for f in features) == sorted((r.id, r.color) for r in markers)
