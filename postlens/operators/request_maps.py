"""Story maps for many logged requests in one job.

Every request gathers the posts created next after it was made, and clusters them by
themselves.  Posts are numbered in order of creation, so a request needs only the place
where its posts begin; posts and requests then meet in blocks of places.  A request's
posts are clustered inside a task, all requests in parallel; one too large for a task is
fitted on the whole cluster.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import session
from postlens.functions.text import whitespace_tokens
from postlens.operators.cluster import kmeans_pipeline
from postlens.operators.features import CLUSTER_WIDTH, without_stop_words
from postlens.operators.ordering import running_sum
from postlens.operators.stories import DEFAULT_K, story_markers
from postlens.sources.sinks import materialize

DEFAULT_POSTS = 1000
# Places at which posts and requests meet at a time.
PLACES = 1024
# A request of more posts times clusters than this is not clustered inside one task.
IN_TASK = 1 << 20


def next_posts(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the ``n_posts`` posts created soonest at or after ``requested_at``.

    Returns the columns of both tables.  ``posts`` has ``id`` and ``created``, a time in
    whole seconds; equal times go by smaller id, posts without a time are left out.  A
    request gets all later posts when there are fewer, and no rows when there are none or
    it asks for none.
    """
    timed = posts.where(F.col("created").isNotNull()).withColumn("_second", F.unix_seconds("created"))
    asked = requests.withColumn("_second", F.ceil(F.unix_micros("requested_at") / 1_000_000))
    seconds = timed.select("_second", F.lit(1).alias("n")).unionByName(asked.select("_second", F.lit(0).alias("n")))
    seconds = seconds.where(F.col("_second").isNotNull()).groupBy("_second").agg(F.sum("n").alias("n"))
    before = running_sum(seconds, [], "_second", "n", "_before", inclusive=False).select("_second", "_before")

    in_second = F.row_number().over(Window.partitionBy("_second").orderBy("id"))
    placed = timed.join(before, "_second").withColumn("_place", F.col("_before") + in_second - 1).drop("_second", "_before")
    placed = placed.withColumn("_block", F.floor(F.col("_place") / PLACES))

    n_posts = timed.select(F.count("*")).scalar()
    spans = asked.join(before, "_second").withColumn("_end", F.least(F.col("_before") + F.col("n_posts"), n_posts))
    spans = spans.where(F.col("_end") > F.col("_before"))
    blocks = F.sequence(F.floor(F.col("_before") / PLACES), F.floor((F.col("_end") - 1) / PLACES))
    met = placed.join(spans.drop("_second").withColumn("_block", F.explode(blocks)), "_block")
    met = met.where((F.col("_place") >= F.col("_before")) & (F.col("_place") < F.col("_end")))
    return met.drop("_block", "_place", "_before", "_end")


def fit_stories(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, groups: np.ndarray, k: int,
                seed: int = 1, max_iter: int = 10) -> np.ndarray:
    """The cluster of each post by k-means on the TF-IDF of its terms.

    ``rows``, ``terms`` and ``counts`` are the entries of all posts; ``groups`` numbers posts
    with equal texts alike.  Random posts with different texts are the first centres.
    """
    n = len(groups)
    terms, column = np.unique(terms, return_inverse=True)
    weights = counts * np.log((n + 1) / (np.bincount(column, minlength=len(terms)) + 1))[column]
    _, first = np.unique(groups, return_index=True)
    chosen = np.sort(np.random.default_rng(seed).permutation(first)[:k])
    at = np.full(n, -1)
    at[chosen] = np.arange(len(chosen))
    centres = np.zeros((len(chosen), len(terms)))
    own = at[rows] >= 0
    centres[at[rows][own], column[own]] = weights[own]
    clusters = np.zeros(n, np.int64)
    for step in range(max_iter + 1):
        # Distances but for the length of the post, which is the same for all centres.
        away = [(c * c).sum() - 2 * np.bincount(rows, weights * c[column], n) for c in centres]
        clusters = np.argmin(away, axis=0)
        if step == max_iter:
            break
        sums = np.bincount(clusters[rows] * len(terms) + column, weights, centres.size).reshape(centres.shape)
        sizes = np.bincount(clusters, minlength=len(centres))[:, None]
        moved = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        still = ((moved - centres) ** 2).sum(axis=1).max() <= 1e-8
        centres = moved
        if still:
            break
    return clusters


def _cluster_in_tasks(gathered: DataFrame, seed: int) -> DataFrame:
    """Add ``cluster``: the posts of each request clustered by themselves, one request at a time in a task."""
    kept = [f for f in gathered.schema.fields if f.name != "text"]
    # Dealt out first, so that the texts travel without their features.
    counted = gathered.repartition("request_id").withColumn("_terms", without_stop_words(whitespace_tokens("text")))
    counted = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=CLUSTER_WIDTH).transform(counted)
    schema = T.StructType([*kept, T.StructField("text", T.StringType()), T.StructField("cluster", T.IntegerType())])

    def one(posts: pa.Table) -> pa.Table:
        posts = posts.sort_by("id").combine_chunks()
        vectors = posts["_counts"].chunk(0)
        indices, values = vectors.field("indices"), vectors.field("values")
        rows = np.repeat(np.arange(len(posts)), np.diff(indices.offsets.to_numpy()))
        groups = posts["text"].chunk(0).dictionary_encode().indices.to_numpy()
        clusters = fit_stories(rows, indices.flatten().to_numpy(), values.flatten().to_numpy(), groups,
                               posts["k"][0].as_py(), seed)
        return posts.select(schema.names[:-1]).append_column("cluster", pa.array(clusters, pa.int32()))

    return counted.drop("_terms").groupBy("request_id").applyInArrow(one, schema)


def cluster_requests(gathered: DataFrame, *, seed: int = 1, in_task: int = IN_TASK) -> DataFrame:
    """Add ``cluster`` (0 to k-1) to the gathered posts of requests, each clustered by itself.

    ``gathered`` holds ``request_id, n_posts, k, id, text`` and more columns.  Requests whose
    posts times clusters exceed ``in_task`` are fitted one after another by the distributed
    k-means, so no task ever holds more than that.
    """
    large = F.col("n_posts") * F.col("k") > in_task
    parts = [_cluster_in_tasks(gathered.where(~large), seed)]
    spark = gathered.sparkSession
    apart = materialize(spark, gathered.where(large), session.job_dir(spark, "large_requests"))
    for r in apart.select("request_id", "k").distinct().collect():
        own = apart.where(F.col("request_id") == r["request_id"])
        fitted = kmeans_pipeline(k=r["k"], seed=seed).fit(own) if r["k"] > 1 else None
        assigned = fitted.transform(own) if fitted else own.withColumn("cluster", F.lit(0))
        parts.append(assigned.select(*gathered.columns, F.col("cluster").cast("int").alias("cluster")))
    return reduce(DataFrame.unionByName, parts)


def mark_requests(clustered: DataFrame) -> DataFrame:
    """Colour the posts of each request by the cluster that best matches its ``term``.

    That is the cluster with most posts whose text contains the term, the lowest of equals,
    and cluster 0 without a match.  A null term matches nothing, an empty one everything.
    Only a row per request meets the posts, which stay where they are; ``clustered`` is read
    twice, so it should be stored.
    """
    matches = F.count_if(F.col("text").contains(F.col("term"))).alias("n")
    counts = clustered.groupBy(F.col("request_id").alias("_request"), "cluster").agg(matches)
    best = counts.groupBy("_request").agg(F.max(F.struct("n", (-F.col("cluster")).alias("lowest"))).alias("_best"))
    # Stored, so that Spark knows how small it is.
    spark = clustered.sparkSession
    best = materialize(spark, best, session.job_dir(spark, "request_stories"))
    marked = clustered.join(best, F.col("request_id").eqNullSafe(F.col("_request")))
    chosen = F.when(F.col("_best.n") > 0, -F.col("_best.lowest")).otherwise(0)
    return story_markers(marked.withColumn("_chosen", chosen), F.col("term"), F.col("_chosen")).drop("_request", "_best", "_chosen")


def with_defaults(requests: DataFrame) -> DataFrame:
    """``request_id, term, k, n_posts, requested_at`` with the usual numbers where none was asked for."""
    return requests.select(
        "request_id", "term", F.greatest(F.coalesce("k", F.lit(DEFAULT_K)), F.lit(1)).alias("k"),
        F.coalesce("n_posts", F.lit(DEFAULT_POSTS)).alias("n_posts"), "requested_at",
    )
