"""The refreshed archive, the digest of recent stories and the tuned classifier."""

import json
import math
import os

from pyspark.sql import functions as F
from postlens.plans import classifiers, clusters
from postlens.sources import feed


def test_refreshed_archive(spark, sf0001):
    archive = spark.read.parquet(os.path.join(sf0001, "post_archive.parquet"))
    old = archive.orderBy("id").select("id").distinct().orderBy("id").limit(3).collect()
    kept, gone, again = (r["id"] for r in old)
    # Made-up feed lines: new copies of a post, a new post, deletions and other lines.
    values = [
        {"id": kept, "text": "earlier"}, {"id": kept, "text": "later", "extra": 1, "lang": 5},
        {"delete": {"status": {"id": gone}}}, {"id": gone, "text": "back?"}, {"id": -5, "text": "new"},
        {"id": "7", "text": "no number"}, {"delete": "x"},
    ]
    lines = spark.createDataFrame([(i, json.dumps(v)) for i, v in enumerate(values)], "seq long, value string")
    lines = lines.withColumn("received_at", F.lit("2100-01-01").cast("timestamp"))
    first = feed.refreshed_archive(archive, lines).persist()
    found = {r["id"]: r for r in first.collect()}
    assert first.columns == [*[c for c in archive.columns if c != "fetched_at"], "fetched_at"]
    assert len(found) == first.count() == archive.select("id").distinct().count() - 1 + 1
    assert (found[kept]["text"], found[kept]["lang"], found[-5]["text"]) == ("later", None, "new")
    assert gone not in found and again in found
    assert feed.refreshed_archive(first, lines).exceptAll(first).isEmpty()


def test_story_digest_covers_the_recent_posts(spark, sf001):
    found = clusters.story_digest(spark, sf001).collect()
    assert sum(r["n_posts"] for r in found) > 0
    assert all((r["last_created"] - r["first_created"]).total_seconds() <= 86400 for r in found)


def test_tuned_classifier(spark, sf0001):
    found = classifiers.tune_classifier(spark, sf0001, strengths=(0.0, 0.1), n_folds=2).collect()
    chosen = [r for r in found if r["chosen"]]
    assert len(found) == 2 and len(chosen) == 1
    assert chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in found)
    assert all((r["test_accuracy"] is not None) == r["chosen"] for r in found)
