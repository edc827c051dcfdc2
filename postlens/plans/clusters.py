"""Story and topic jobs: k-means, elbow curve, LDA, Gaussian mixtures and the story map.

Inputs are written once per run (``materialize``) before fitting, which cuts their
lineage: iterative fits then re-read Parquet instead of recomputing the archive
reduction and text preparation on every pass.
"""

from __future__ import annotations


from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from postlens import session
from postlens.functions.dates import created_time
from postlens.functions.text import whitespace_tokens
from postlens.operators import classify, cluster, features, request_maps, stories
from postlens.operators.features import TOPIC_WIDTH
from postlens.plans.classifiers import served_model
from postlens.plans.corpus import DEFAULT_CORPORA
from postlens.operators.corpus import union_corpora
from postlens.sources import sinks
from postlens.sources.tables import read_geotagged_posts, read_current_posts, read_table



def _geo_posts(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    return sinks.materialize(spark, read_geotagged_posts(spark, folder), out_path)


def _topic_rows(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    rows = read_table(spark, folder, "topic_corpora", ["row_no", "corpus", "text"]).where(F.col("text").isNotNull())
    return sinks.materialize(spark, rows, out_path)


def kmeans_clusters(posts: DataFrame, k: int = 8, weighting: str = "tfidf", keep: list[str] | None = None) -> DataFrame:
    """Cluster ``posts`` by k-means: ``keep`` columns, ``cluster`` and ``distance``.  No posts give no rows."""
    keep = keep or ["id"]
    if posts.isEmpty():
        return posts.select(*keep, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")).limit(0)
    return cluster.kmeans_assigned(posts, k, keep, weighting)


def kmeans_tfidf(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Geotagged posts in ``k`` stories by k-means on TF-IDF: ``id, cluster, distance``."""
    work = session.job_dir(spark, "kmeans_tfidf")
    posts = _geo_posts(spark, folder, f"{work}/posts")
    assigned = kmeans_clusters(posts, k)
    assigned = sinks.materialize(spark, assigned, f"{work}/assigned")
    cluster.log_fit(assigned, "kmeans_tfidf")
    return assigned


def kmeans_tf(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Geotagged posts clustered on raw hashed term counts: ``id, cluster, distance``."""
    work = session.job_dir(spark, "kmeans_tf")
    posts = _geo_posts(spark, folder, f"{work}/posts")
    assigned = kmeans_clusters(posts, k, weighting="tf")
    assigned = sinks.materialize(spark, assigned, f"{work}/assigned")
    cluster.log_fit(assigned, "kmeans_tf")
    return assigned


def elbow_curve(spark: SparkSession, folder: str, ks=range(2, 11)) -> DataFrame:
    """Within-cluster squared error for each k: ``k, wssse, error``."""
    posts = _geo_posts(spark, folder, session.job_dir(spark, "elbow"))
    return cluster.elbow_curve(spark, posts, ks)


def refit_saved_featurizer(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the unfitted tokenize-to-k-means chain, load it and fit it on topical posts."""
    path = path or session.job_dir(spark, "kmeans_chain")
    cluster.kmeans_pipeline(k=8).write().save(path)
    rows = _topic_rows(spark, folder, f"{path}-rows")
    _, out = cluster.cluster_with_pipeline(rows, path)
    return out.select("row_no", F.col("cluster").cast("int").alias("cluster"))


def cluster_model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit k-means on TF-IDF, store the whole fitted chain, reload it: ``id, before, after``."""
    path = path or session.job_dir(spark, "kmeans_model")
    posts = _geo_posts(spark, folder, f"{path}-posts")
    model = cluster.kmeans_pipeline(k=8).fit(posts)
    model.write().save(path)
    before = sinks.materialize(
        spark, model.transform(posts).select("id", "text", F.col("cluster").cast("int").alias("before")),
        f"{path}-before",
    )
    reloaded = PipelineModel.load(path)
    return reloaded.transform(before).select("id", "before", F.col("cluster").cast("int").alias("after"))


def lda_topics(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Topic mixture and dominant topic of each geotagged post: ``id, topic_distribution, topic``."""
    work = session.job_dir(spark, "lda")
    posts = _geo_posts(spark, folder, f"{work}/posts")
    model = cluster.lda_pipeline(k=k, width=TOPIC_WIDTH, min_doc_freq=5).fit(posts)
    return sinks.materialize(spark, cluster.topics(model, posts, ["id"], k), f"{work}/topics")


def describe_topics(spark: SparkSession, folder: str, k: int = 8, max_terms: int = 10, min_doc_freq: int = 5) -> DataFrame:
    """Top terms of each topic of the topical corpora, as words: ``topic, rank, term, weight``.

    Each term is a feature of its own.  The numbered vocabulary is a table that the posts and
    the described topics are joined with; terms of fewer than ``min_doc_freq`` posts weigh
    nothing and are not in it.
    """
    work = session.job_dir(spark, "describe_topics")
    rows = _topic_rows(spark, folder, f"{work}/rows")
    tokens = rows.select("row_no", features.without_stop_words(whitespace_tokens("text")).alias("tokens"))
    tf = sinks.materialize(spark, features.term_frequencies(tokens, "row_no"), f"{work}/counts")
    frequencies = features.document_frequencies(tf, rows.count(), min_doc_freq, "row_no").where("idf > 0")
    terms = sinks.materialize(spark, features.number_terms(frequencies), f"{work}/terms")
    if terms.isEmpty():
        return spark.createDataFrame([], "topic int, rank int, term string, weight double")
    weights = features.tf_idf(tf, terms, "row_no").join(terms.select("term", "index"), "term")
    vectors = sinks.materialize(spark, features.term_vectors(weights, terms.count(), "row_no"), f"{work}/vectors")
    model = LDA(k=k, seed=1, maxIter=20, optimizer="em").fit(vectors)
    return sinks.materialize(spark, cluster.describe_topics(spark, model, terms, max_terms), f"{work}/topic_terms")


def gmm_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Geotagged posts in a ``k``-component Gaussian mixture: ``id, cluster, probability``."""
    work = session.job_dir(spark, "gmm")
    posts = _geo_posts(spark, folder, f"{work}/posts")
    model = cluster.gmm_pipeline(k=k).fit(posts)
    return sinks.materialize(spark, cluster.gmm_assign(model, posts, ["id"]), f"{work}/assigned")


def topic_corpora_lda(spark: SparkSession, folder: str, k: int = 8, path: str | None = None) -> DataFrame:
    """Topic mix and dominant topic of every topical post; the model is stored and its topics described."""
    path = path or session.job_dir(spark, "topic_corpora_lda")
    rows = _topic_rows(spark, folder, f"{path}/rows")
    model = cluster.lda_pipeline(k=k, min_doc_freq=5).fit(rows)
    model.write().save(f"{path}/model")
    cluster.describe_topics(spark, model.stages[-1], cluster.bucket_terms(rows)).write.parquet(f"{path}/topic_terms")
    return sinks.materialize(spark, cluster.topics(model, rows, ["row_no", "corpus"], k), f"{path}/topics")


def sort_by_topics(spark: SparkSession, folder: str, n: int = 20000, k: int = 8) -> DataFrame:
    """Topical posts ordered by their topic distribution, first ``n``."""
    mixed = topic_corpora_lda(spark, folder, k)
    return mixed.orderBy("topic_distribution", "row_no").limit(n)


def topic_corpora_kmeans(spark: SparkSession, folder: str, names: list[str] | None = None, k: int = 8,
                         path: str | None = None) -> DataFrame:
    """Chosen topical corpora stacked and clustered on raw term counts; results and model stored."""
    path = path or session.job_dir(spark, "topic_corpora_kmeans")
    corpora = read_table(spark, folder, "topic_corpora", ["row_no", "corpus", "text"])
    rows = union_corpora(corpora, names or DEFAULT_CORPORA).where(F.col("text").isNotNull())
    rows = sinks.materialize(spark, rows, f"{path}/rows")
    model = cluster.kmeans_pipeline(k=k, weighting="tf").fit(rows)
    model.write().save(f"{path}/model")
    out = model.transform(rows).select("row_no", "corpus", "text", F.col("cluster").cast("int").alias("cluster"))
    return sinks.materialize(spark, out, f"{path}/results")


def _genuine_recent(spark: SparkSession, folder: str, end, k: int, columns: list[str]) -> DataFrame:
    """``id, text, created, cluster`` and ``columns`` of posts judged genuine in the 24 hours to ``end``."""
    work = session.job_dir(spark, "genuine_recent")
    posts = read_current_posts(spark, folder, ["id", "text", "created_at", *columns])
    posts = posts.withColumn("created", created_time(F.col("created_at"))).drop("created_at")
    end_col = F.lit(end).cast("timestamp") if end is not None else posts.select(F.max("created")).scalar()
    keep = ["id", "text", "created", *columns]
    recent = posts.where(
        F.col("text").isNotNull() & F.col("created").between(end_col - F.expr("INTERVAL 24 HOURS"), end_col)
    ).select(*keep)
    scored = classify.score_text(served_model(spark, folder), recent, keep)
    genuine = sinks.materialize(spark, scored.where(F.col("label") == 0).drop("label"), f"{work}/genuine")
    assigned = kmeans_clusters(genuine, k, keep=keep)
    return assigned.drop("distance")


def genuine_recent_stories(spark: SparkSession, folder: str, end=None, k: int = 8) -> DataFrame:
    """Stories among posts judged genuine from the 24 hours before ``end``: ``id, created, cluster``.

    ``end`` defaults to the latest creation time in the current archive.
    """
    return _genuine_recent(spark, folder, end, k, []).select("id", "created", "cluster")


def story_digest(spark: SparkSession, folder: str, end=None, k: int = 8, out_path: str | None = None) -> DataFrame:
    """One row on each story of ``genuine_recent_stories``, to brief journalists.

    The posts with their story are written to ``out_path``.
    """
    posts = _genuine_recent(spark, folder, end, k, ["user", "retweet_count"])
    return stories.digest(sinks.materialize(spark, posts, out_path or session.job_dir(spark, "story_digest")))


def keyword_story_map(spark: SparkSession, folder: str, keyword: str = "I'm", n: int = 1000, k: int = 8,
                      out_path: str | None = None) -> DataFrame:
    """Gather ``n`` geotagged posts, score and cluster them, colour the story matching ``keyword``.

    Returns ``id, lat, lon, label, cluster, color, popup`` and writes the map layer to
    ``out_path``.  Stages hand over in memory: the gathered, scored posts are cached
    for the k-means passes, and the returned markers stay cached (``unpersist`` them
    when done).
    """
    out_path = out_path or session.job_dir(spark, "story_map")
    gathered = read_geotagged_posts(spark, folder).orderBy("id").limit(n)
    scored = classify.score_text(served_model(spark, folder), gathered, ["id", "text", "lon", "lat"])
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cluster.kmeans_pipeline(k=k).fit(scored)
        assigned = model.transform(scored).withColumn("cluster", F.col("cluster").cast("int"))
        markers = stories.keyword_story(spark, assigned, keyword, k).select(
            "id", "lat", "lon", "label", "cluster", "color", "popup"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        sinks.sink_map_layer(spark, markers, f"{out_path}/layer")
    finally:
        scored.unpersist()
    return markers


def keyword_story_map_for_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The story map of every logged request: its posts, clustered by themselves and coloured for its term.

    Returns ``request_id, id, lat, lon, label, cluster, color, popup`` and writes a map layer
    per request under ``out_path``.  Each post is scored once, however many requests gather it.
    """
    work = session.job_dir(spark, "request_maps")
    posts = read_geotagged_posts(spark, folder, ["created_at"]).withColumn("created", created_time(F.col("created_at")))
    scored = classify.score_text(served_model(spark, folder), posts, ["id", "text", "lon", "lat", "created"])
    scored = sinks.materialize(spark, scored, f"{work}/scored")
    columns = ["request_id", "term", "k", "n_posts", "requested_at"]
    requests = request_maps.with_defaults(read_table(spark, folder, "story_requests", columns))
    gathered = request_maps.next_posts(scored, requests).drop("created", "requested_at")
    clustered = sinks.materialize(spark, request_maps.cluster_requests(gathered), f"{work}/clustered")
    markers = request_maps.mark_requests(clustered).select(
        "request_id", "id", "lat", "lon", "label", "cluster", "color", "popup"
    )
    sinks.sink_map_layers(markers, out_path or f"{work}/layers", "request_id")
    return markers


def story_timeline(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Posts per story per creation day, to follow each story over time: ``cluster, day, n``.

    Stories are the k-means clusters of geotagged posts (as ``kmeans_tfidf``); posts
    whose creation time does not parse are counted under a null day.
    """
    work = session.job_dir(spark, "story_timeline")
    posts = sinks.materialize(spark, read_geotagged_posts(spark, folder, ["created_at"]), f"{work}/posts")
    assigned = kmeans_clusters(posts, k, keep=["id", "created_at"])
    days = assigned.withColumn("day", F.to_date(created_time(F.col("created_at"))))
    return days.groupBy("cluster", "day").agg(F.count(F.lit(1)).alias("n"))
