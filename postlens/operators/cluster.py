"""Stories and topics: k-means, LDA and Gaussian mixtures over post text features.

Fits use ``pyspark.ml``.  Feature frames are persisted before repeated fits and
released afterwards.  Distances to the assigned centre are computed for whole Arrow
batches of feature vectors against broadcast centres, which hold only their non-zero
entries (at most k x width values, fixed by the model).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA, GaussianMixture, KMeans, LDAModel
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from postlens.functions.text import whitespace_tokens
from postlens.operators.features import (
    CLUSTER_WIDTH, TOPIC_WIDTH, featurizer_stages, hashed_terms, stop_word_remover, tokenizer, vector_entries, without_stop_words,
)
from postlens.operators.lloyd import fit_centres, nearest_centre, squared_error
from postlens.operators.topics import TermTopics, TermTopicsModel

log = logging.getLogger(__name__)


def kmeans_estimator(k: int = 8, seed: int = 1, max_iter: int = 10, init: str = "random") -> KMeans:
    # The row solver suits sparse, wide features and copes with repeated points.
    return KMeans(k=k, seed=seed, maxIter=max_iter, initMode=init, featuresCol="features",
                  predictionCol="cluster", solver="row")


def kmeans_pipeline(
    k: int = 8,
    width: int = CLUSTER_WIDTH,
    weighting: str = "tfidf",
    seed: int = 1,
    max_iter: int = 10,
    init: str = "random",
    input_col: str = "text",
    normalize: bool = False,
) -> Pipeline:
    """Unfitted chain: whitespace tokens, stop words, hashed counts, (idf,) k-means.

    ``init="k-means||"`` uses Spark's default initialization.  ``normalize`` scales
    each post's vector to unit length first, so long posts do not dominate and
    Euclidean k-means behaves like clustering by cosine similarity.
    """
    stages = featurizer_stages(width, weighting, 0, input_col)
    if normalize:
        stages[-1].set(stages[-1].outputCol, "unnormalized")
        stages.append(Normalizer(p=2.0, inputCol="unnormalized", outputCol="features"))
    return Pipeline(stages=[*stages, kmeans_estimator(k, seed, max_iter, init)])


def cluster_with_pipeline(posts: DataFrame, pipeline: Pipeline | str) -> tuple[PipelineModel, DataFrame]:
    """Fit a caller's unfitted chain (or one saved at a path) on ``posts`` and apply it.

    Any chain ending in a clusterer works; the saved form lets a tuned chain be reused
    on new posts without carrying its fitted state.
    """
    chain = Pipeline.load(pipeline) if isinstance(pipeline, str) else pipeline
    model = chain.fit(posts)
    return model, model.transform(posts)


def _centre_entries(centres) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The non-zero entries of all centres: keys (centre times width plus position), values; squared lengths; width."""
    centres = [np.asarray(c, dtype=np.float64) for c in centres]
    width = max(len(c) for c in centres)
    at = [np.flatnonzero(c) for c in centres]
    keys = np.concatenate([i * width + a for i, a in enumerate(at)]).astype(np.int64)
    values = np.concatenate([c[a] for c, a in zip(centres, at)])
    return keys, values, np.array([c @ c for c in centres]), width


def distance_column(spark, kmeans_model, features: str = "features", cluster: str = "cluster") -> Column:
    """Euclidean distance of each row's features to the centre of its assigned cluster."""
    return centre_distance(spark, kmeans_model.clusterCenters(), features, cluster)


def centre_distance(spark, centres, features: str = "features", cluster: str = "cluster") -> Column:
    """Euclidean distance of each row's features to that of ``centres`` which ``cluster`` numbers.

    Each Arrow batch is computed at once: the entries of all its vectors are looked up among
    the broadcast non-zero entries of the centres.
    """
    shared = spark.sparkContext.broadcast(_centre_entries(centres))

    @F.arrow_udf(T.DoubleType())
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        keys, centre_values, norms, width = shared.value
        rows, positions, values = vector_entries(vectors)
        assigned = clusters.to_numpy(zero_copy_only=False).astype(np.int64)
        wanted = assigned[rows] * width + positions
        found = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        met = np.where(keys[found] == wanted, centre_values[found], 0.0) if len(keys) else 0.0
        squared = np.bincount(rows, values * (values - 2.0 * met), len(vectors)) + norms[assigned]
        return pa.array(np.sqrt(np.maximum(squared, 0.0)))

    return distance(F.col(features), F.col(cluster))


def assign(spark, model: PipelineModel, posts: DataFrame, keep: list[str], with_distance: bool = True) -> DataFrame:
    """Apply a fitted k-means chain: ``keep`` columns, ``cluster`` and optionally ``distance``."""
    out = model.transform(posts)
    cols = [*keep, F.col("cluster").cast("int").alias("cluster")]
    if with_distance:
        cols.append(distance_column(spark, model.stages[-1]).alias("distance"))
    return out.select(*cols)


def kmeans_assigned(posts: DataFrame, k: int, keep: list[str], weighting: str = "tfidf", seed: int = 1, max_iter: int = 10) -> DataFrame:
    """Fit k-means as ``kmeans_pipeline`` does and assign each post: ``keep`` columns, ``cluster`` and ``distance``.

    For posts with many different words: an iteration sends the driver what changes in the
    centres, not the whole centres.  There is no model to store.
    """
    featured = Pipeline(stages=featurizer_stages(CLUSTER_WIDTH, weighting, 0)).fit(posts).transform(posts)
    vectors = featured.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fit_centres(vectors, k, seed, max_iter, "random", exact=True)
    finally:
        vectors.unpersist()
    assigned = featured.withColumn("cluster", nearest_centre(featured, centres))
    return assigned.select(*keep, "cluster", centre_distance(posts.sparkSession, centres.T).alias("distance"))


def log_fit(assigned: DataFrame, label: str = "clusters") -> tuple[list[tuple[int, int]], float]:
    """Log and return the posts per cluster and the cost of a fit: its summed squared distances.

    The cost is that of the centres the fit ended with.  The training summary of a fit that
    stopped at its last iteration still has the cost of the centres before.
    """
    squared = F.sum(F.col("distance") * F.col("distance"))
    rows = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), squared.alias("cost")).orderBy("cluster").collect()
    sizes, cost = [(r["cluster"], r["n"]) for r in rows], float(sum(r["cost"] for r in rows))
    log.info("%s: cost %s, posts per cluster %s", label, cost, sizes)
    return sizes, cost


def log_cluster_sizes(assigned: DataFrame, label: str = "clusters") -> list[tuple[int, int]]:
    """Log posts per cluster (k rows reach the driver) and return them."""
    sizes = [(r["cluster"], r["n"]) for r in cluster_sizes(assigned).orderBy("cluster").collect()]
    log.info("%s: posts per cluster %s", label, sizes)
    return sizes


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Posts per cluster; empty clusters are absent."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def elbow_curve(spark, posts: DataFrame, ks=range(2, 11), width: int = CLUSTER_WIDTH, seed: int = 1,
                max_iter: int = 20, parallelism: int = 4) -> DataFrame:
    """Within-cluster squared error per k, features built once for all fits.

    Each k is fitted with the default (k-means||) initialization; up to
    ``parallelism`` fits run at once, as independent Spark jobs over the same cached
    features.  ``wssse`` is recomputed from the final centres.  A failed fit gives a
    null ``wssse`` and its message in ``error``.
    """
    featurizer = Pipeline(stages=featurizer_stages(width, "tfidf", 0)).fit(posts)
    feats = featurizer.transform(posts).select("features").persist(StorageLevel.MEMORY_AND_DISK)

    def one(k: int):
        try:
            return (int(k), squared_error(feats, fit_centres(feats, k, seed, max_iter)), None)
        except Exception as exc:  # a failed k keeps its row
            return (int(k), None, f"{type(exc).__name__}: {exc}")

    try:
        feats.count()
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, list(ks)))
    finally:
        feats.unpersist()
    return spark.createDataFrame(rows, "k int, wssse double, error string")


def dominant_topic(distribution: Column) -> Column:
    """Zero-based index of the largest value; the first maximum wins."""
    return (F.array_position(distribution, F.array_max(distribution)) - 1).cast("int")


def normalized_distribution(vec_col: str, k: int) -> Column:
    """A topic vector as an array summing to 1; a post without any weighted term gets the uniform mix."""
    arr = vector_to_array(F.col(vec_col))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    return F.when(total > 0, F.transform(arr, lambda x: x / total)).otherwise(uniform)


def lda_pipeline(k: int = 8, width: int = TOPIC_WIDTH, min_doc_freq: int = 5, seed: int = 1,
                 max_iter: int = 20, input_col: str = "text", optimizer: str = "em") -> Pipeline:
    """Whitespace tokens, stop words, hashed counts, idf, LDA.

    ``optimizer="em"`` passes over all posts in every iteration (see ``TermTopics``);
    ``"online"`` samples mini-batches of posts, at some cost in fit.
    """
    if optimizer == "em":
        fit = TermTopics(k=k, seed=seed, maxIter=max_iter, outputCol="topic_vector")
    else:
        fit = LDA(k=k, seed=seed, maxIter=max_iter, optimizer=optimizer, topicDistributionCol="topic_vector")
    return Pipeline(
        stages=[
            tokenizer(input_col, "tokens"),
            stop_word_remover("tokens", "filtered"),
            HashingTF(inputCol="filtered", outputCol="tf", numFeatures=width),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
            fit,
        ]
    )


def topics(model: PipelineModel, posts: DataFrame, keep: list[str], k: int) -> DataFrame:
    """``keep`` columns, ``topic_distribution`` (sums to 1) and ``topic`` (dominant topic)."""
    out = model.transform(posts).select(*keep, normalized_distribution("topic_vector", k).alias("topic_distribution"))
    return out.withColumn("topic", dominant_topic(F.col("topic_distribution")))


def describe_topics(spark, model: LDAModel | TermTopicsModel, terms: DataFrame, max_terms: int = 10) -> DataFrame:
    """Top terms per topic as words: ``topic, rank, term, weight``.

    ``terms`` names the features: ``index, term``.  Only the ``k * max_terms`` described
    features pass the driver; their words are found by a join.
    """
    rows = model.describe(max_terms) if isinstance(model, TermTopicsModel) else [
        (int(r["topic"]), rank, int(i), float(weight))
        for r in model.describeTopics(max_terms).collect()
        for rank, (i, weight) in enumerate(zip(r["termIndices"], r["termWeights"]), 1)
    ]
    described = spark.createDataFrame(rows, "topic int, rank int, index int, weight double")
    return terms.select("index", "term").join(F.broadcast(described), "index").select("topic", "rank", "term", "weight")


def bucket_terms(posts: DataFrame, width: int = TOPIC_WIDTH, text_col: str = "text") -> DataFrame:
    """``index, term``: the most frequent term of every bucket of hashed features."""
    terms = posts.select(F.explode(without_stop_words(whitespace_tokens(text_col))).alias("term"))
    counted = hashed_terms(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")), width)
    return counted.groupBy("index").agg(F.max_by("term", F.struct("n", "term")).alias("term"))


def gmm_pipeline(k: int = 8, width: int = 1 << 10, dims: int = 10, seed: int = 1, max_iter: int = 100) -> Pipeline:
    """Narrow hashed TF-IDF, PCA to ``dims`` dimensions, ``k``-component Gaussian mixture.

    Full covariances over wide features do not fit in memory (k x width^2 values), so
    the features are hashed narrowly and reduced before the mixture is fitted.
    """
    return Pipeline(
        stages=[
            *featurizer_stages(width, "tfidf", 0),
            PCA(k=dims, inputCol="features", outputCol="reduced"),
            GaussianMixture(k=k, seed=seed, maxIter=max_iter, featuresCol="reduced",
                            probabilityCol="probability_vector", predictionCol="gmm_prediction"),
        ]
    )


def gmm_assign(model: PipelineModel, posts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``cluster`` (first largest probability) and ``probability``."""
    out = model.transform(posts).select(*keep, vector_to_array("probability_vector").alias("probability"))
    return out.withColumn("cluster", dominant_topic(F.col("probability"))).select(*keep, "cluster", "probability")
