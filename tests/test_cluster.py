"""Clustering and topics: invariants of the fits."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import cluster
from postlens.operators.features import STOP_WORDS, featurizer_stages
from postlens.plans import clusters


def _planted(spark):
    # Made-up topical posts: three corpora with disjoint vocabularies, one listed twice.
    vocab = {
        "politics": ["senate", "ballot", "vote", "minister"],
        "weather": ["rain", "storm", "frost", "thunder"],
        "sports": ["goal", "match", "derby", "striker"],
    }
    rows, n = [], 0
    for name, words in vocab.items():
        for i in range(30):
            rows.append((n, name, " ".join(words[(i + j) % 4] for j in range(3))))
            n += 1
    return spark.createDataFrame(rows, "row_no long, corpus string, text string")


def test_stop_words_are_sparks_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_kmeans_assigns_nearest_centre_and_cost(spark):
    posts = _planted(spark).withColumnRenamed("row_no", "id")
    model = cluster.kmeans_pipeline(k=3, init="k-means||").fit(posts)
    assigned = cluster.assign(spark, model, posts, ["id", "features"]).collect()
    centres = np.array(model.stages[-1].clusterCenters())
    total = 0.0
    for r in assigned:
        x = r["features"].toArray()
        dists = np.sqrt(((centres - x) ** 2).sum(axis=1))
        assert np.isclose(dists[r["cluster"]], r["distance"], atol=1e-9)
        assert dists[r["cluster"]] <= dists.min() + 1e-9
        total += r["distance"] ** 2
    assert np.isclose(total, model.stages[-1].summary.trainingCost, rtol=1e-6)


def test_planted_topics_are_recovered(spark):
    posts = _planted(spark).withColumnRenamed("row_no", "id")
    model = cluster.kmeans_pipeline(k=3, init="k-means||", weighting="tf").fit(posts)
    out = model.transform(posts).groupBy("corpus").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in out)


def test_compacted_features_keep_distances(spark):
    posts = _planted(spark)
    wide = featurizer_stages(1 << 12, "tfidf", 0, compact=False)
    narrow = featurizer_stages(1 << 12, "tfidf", 0, compact=True)
    from pyspark.ml import Pipeline

    a = Pipeline(stages=wide).fit(posts).transform(posts).select("row_no", "features").orderBy("row_no").collect()
    b = Pipeline(stages=narrow).fit(posts).transform(posts).select("row_no", "features").orderBy("row_no").collect()
    for (ra, rb), (sa, sb) in zip(zip(a, b), zip(a[1:], b[1:])):
        da = np.linalg.norm(ra["features"].toArray() - sa["features"].toArray())
        db = np.linalg.norm(rb["features"].toArray() - sb["features"].toArray())
        assert np.isclose(da, db)


def test_elbow_rows(spark):
    posts = _planted(spark)
    out = cluster.elbow_curve(spark, posts, ks=range(2, 5)).orderBy("k").collect()
    assert [r["k"] for r in out] == [2, 3, 4]
    assert all(r["wssse"] >= 0 and r["error"] is None for r in out)


def test_lda_distributions(spark):
    posts = _planted(spark)
    model = cluster.lda_pipeline(k=3, width=1 << 10, min_doc_freq=0, max_iter=5).fit(posts)
    out = cluster.topics(model, posts, ["row_no"], 3).collect()
    for r in out:
        assert abs(sum(r["topic_distribution"]) - 1.0) < 1e-6
        assert r["topic"] == int(np.argmax(r["topic_distribution"]))


def test_dominant_topic_first_max(spark):
    # Made-up topic mixtures, one with a tie for the largest value.
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.1, 0.2, 0.7],)], "d array<double>")
    assert [r[0] for r in df.select(cluster.dominant_topic(F.col("d"))).collect()] == [0, 2]


def test_saved_chain_refits_identically(spark):
    posts = _planted(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="chain-"), "c")
    chain = cluster.kmeans_pipeline(k=3)
    chain.write().save(path)
    from pyspark.ml import Pipeline

    direct = chain.fit(posts).transform(posts).select("row_no", "cluster").orderBy("row_no").collect()
    loaded = Pipeline.load(path).fit(posts).transform(posts).select("row_no", "cluster").orderBy("row_no").collect()
    assert direct == loaded


def test_kmeans_roundtrip_query(spark, sf001):
    rows = clusters.cluster_model_roundtrip(spark, sf001).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)


def test_elbow_keeps_a_failed_k(spark):
    posts = _planted(spark)
    out = {r["k"]: r for r in cluster.elbow_curve(spark, posts, ks=[1, 3]).collect()}
    assert out[1]["wssse"] is None and out[1]["error"]
    assert out[3]["wssse"] is not None and out[3]["error"] is None


def test_gmm_probabilities(spark, sf001):
    rows = clusters.gmm_clusters(spark, sf001).collect()
    assert rows
    for r in rows:
        assert abs(sum(r["probability"]) - 1.0) < 1e-6
        assert r["cluster"] == int(np.argmax(r["probability"]))


def test_described_topics(spark, sf001):
    rows = clusters.describe_topics(spark, sf001).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    assert set(by_topic) == set(range(8))
    for topic_rows in by_topic.values():
        topic_rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in topic_rows] == list(range(1, 11))
        weights = [r["weight"] for r in topic_rows]
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True)
        assert len({r["term"] for r in topic_rows}) == 10 and sum(weights) <= 1 + 1e-9


def test_sort_by_topics_order(spark, sf001):
    rows = clusters.sort_by_topics(spark, sf001).collect()
    keys = [(r["topic_distribution"], r["row_no"]) for r in rows]
    assert keys == sorted(keys)


def test_normalized_kmeans_recovers_planted_topics(spark):
    posts = _planted(spark).withColumnRenamed("row_no", "id")
    model = cluster.kmeans_pipeline(k=3, init="k-means||", normalize=True).fit(posts)
    out = model.transform(posts)
    assert all(r["n"] == 1 for r in out.groupBy("corpus").agg(F.countDistinct("cluster").alias("n")).collect())
    norms = [float(np.linalg.norm(r["features"].toArray())) for r in out.select("features").collect()]
    assert all(abs(n - 1.0) < 1e-9 for n in norms)


def test_online_lda_distributions(spark):
    posts = _planted(spark)
    model = cluster.lda_pipeline(k=3, width=1 << 10, min_doc_freq=0, max_iter=5, optimizer="online").fit(posts)
    for r in cluster.topics(model, posts, ["row_no"], 3).collect():
        assert abs(sum(r["topic_distribution"]) - 1.0) < 1e-6


def test_kept_features_hold_the_same_values(spark, tmp_path):
    from pyspark.ml.linalg import Vectors

    from postlens.operators.features import ActiveFeatures, KeptFeatures

    vectors = [Vectors.sparse(50, [3, 9], [1.0, 2.0]), Vectors.sparse(50, [], []), Vectors.sparse(50, [9, 40], [5.0, 0.0])]
    table = spark.createDataFrame([(v,) for v in vectors], ["tf"]).coalesce(1)
    model = ActiveFeatures(inputCol="tf", outputCol="features").fit(table)
    assert model.getOrDefault(model.indices) == [3, 9]
    model.write().save(str(tmp_path / "kept"))
    rows = KeptFeatures.load(str(tmp_path / "kept")).transform(table).collect()
    assert [r["features"].toArray().tolist() for r in rows] == [[1.0, 2.0], [0.0, 0.0], [0.0, 5.0]]


def test_cost_of_a_fit_that_stops_early_belongs_to_its_last_centres(spark):
    rng = np.random.default_rng(4)
    # Made-up posts that need more than one iteration.
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 25, 6))) for i in range(400)]
    posts = spark.createDataFrame(rows, "id long, text string")
    model = cluster.kmeans_pipeline(k=6, weighting="tf", max_iter=1).fit(posts)
    assigned = cluster.assign(spark, model, posts, ["id", "features"])
    sizes, cost = cluster.log_fit(assigned)
    centres = np.array(model.stages[-1].clusterCenters())
    away = [((centres - r["features"].toArray()) ** 2).sum(axis=1).min() for r in assigned.collect()]
    assert np.isclose(cost, sum(away)) and sum(n for _, n in sizes) == 400
    assert cost < model.stages[-1].summary.trainingCost


def test_distances_of_dense_sparse_and_empty_vectors(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.linalg import Vectors

    vectors = [Vectors.dense([1.0, 0.0, 2.0]), Vectors.sparse(3, [2], [5.0]), Vectors.sparse(3, [], []), Vectors.dense([0.0, 7.0, 0.0])]
    table = spark.createDataFrame([(v,) for v in vectors], ["features"]).coalesce(1)
    model = KMeans(k=2, seed=1, predictionCol="cluster").fit(table)
    for r in model.transform(table).withColumn("distance", cluster.distance_column(spark, model)).collect():
        centre = model.clusterCenters()[r["cluster"]]
        assert np.isclose(r["distance"], np.linalg.norm(r["features"].toArray() - centre))


def test_terms_are_numbered_without_gaps(spark):
    from postlens.operators.features import number_terms

    terms = spark.range(20_000).selectExpr("concat('t', id) AS term", "id AS df")
    rows = number_terms(terms).collect()
    assert sorted(r["index"] for r in rows) == list(range(20_000)) and len({r["term"] for r in rows}) == 20_000


def test_vectors_and_buckets_of_terms(spark):
    from pyspark.ml.feature import HashingTF

    from postlens.operators.features import hashed_terms, term_vectors

    weights = spark.createDataFrame([(1, 7, 2.0), (1, 3, 1.0), (2, 0, 0.5)], "id long, index int, weight double")
    got = {r["id"]: r["features"] for r in term_vectors(weights, 9).collect()}
    assert got[1].size == 9 and got[1].indices.tolist() == [3, 7] and got[1].values.tolist() == [1.0, 2.0]
    assert got[2].toArray()[0] == 0.5
    hashing = HashingTF(numFeatures=64)
    for r in hashed_terms(spark.createDataFrame([("rain",), ("é",), ("",)], "term string"), 64).collect():
        assert r["index"] == hashing.indexOf(r["term"])


def test_stored_topics_are_described_in_words(spark, sf001, tmp_path):
    path = str(tmp_path / "topics")
    clusters.topic_corpora_lda(spark, sf001, path=path)
    rows = spark.read.parquet(f"{path}/topic_terms").collect()
    words = {w for r in spark.read.parquet(f"{path}/rows").collect() for w in r["text"].lower().split()}
    assert len(rows) == 80 and {r["term"] for r in rows} <= words


def test_topics_are_fitted_without_a_graph_of_terms(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from postlens.operators.topics import TermTopicsModel

    # Made-up posts on three subjects that share no word, one without words, each text twice.
    rng = np.random.default_rng(6)
    texts = [" ".join(f"{'abc'[i % 3]}{x}" for x in rng.integers(0, 12, 40)) for i in range(150)] + [""]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "id long, text string").repartition(3)
    model = cluster.lda_pipeline(k=3, width=1 << 12, min_doc_freq=2).fit(posts)
    assert isinstance(model.stages[-1], TermTopicsModel)
    got = {r["id"]: r for r in cluster.topics(model, posts, ["id"], 3).collect()}
    subjects = [{got[i]["topic"] for i in range(s, 150, 3)} for s in range(3)]
    assert all(len(s) == 1 for s in subjects) and len(set.union(*subjects)) == 3
    assert all(np.allclose(got[i]["topic_distribution"], got[i + 151]["topic_distribution"]) for i in range(151))
    assert np.allclose(got[150]["topic_distribution"], 1 / 3)
    model.write().save(str(tmp_path / "model"))
    again = cluster.topics(PipelineModel.load(str(tmp_path / "model")), posts, ["id"], 3).collect()
    assert all(np.allclose(got[r["id"]]["topic_distribution"], r["topic_distribution"]) for r in again)
    described = model.stages[-1].describe(1 << 12)
    assert all(np.isclose(sum(w for t, _, _, w in described if t == topic), 1.0) for topic in range(3))
