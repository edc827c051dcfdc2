"""Topics over wide, sparse term weights, fitted by expectation maximization.

``pyspark.ml``'s EM fit keeps a graph with an edge for every term of every post and shuffles it
in each iteration.  Here an iteration is one pass over the posts: each finds its own mixture
under the present topics, and only the sums of each feature by topic are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasMaxIter, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from postlens.operators.features import vector_entries

# What every topic has beforehand (the defaults of ``pyspark.ml``): of each feature, and of a post in all topics together.
FEATURE_PRIOR = 0.1
POST_PRIOR = 50.0
# Steps in which a post's mixture is found; it starts even, so equal posts get equal mixtures.
STEPS = 10
# Steps that do while the topics still move: in all iterations but the last quarter.
EARLY_STEPS = 3


def _probabilities(sums: np.ndarray) -> np.ndarray:
    """The probability of each feature in each topic, from its sums (width x k)."""
    return (sums + FEATURE_PRIOR) / (sums.sum(axis=0) + FEATURE_PRIOR * len(sums))


def _mixtures(entries: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, topics: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The topic mixtures of ``n`` posts (n x k), and each entry's value divided among the topics (k x entries)."""
    rows, positions, values = entries
    k = topics.shape[1]
    mixtures, parts = np.full((n, k), 1.0 / k), np.zeros((k, 0))
    if len(rows):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        post = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        given, found = np.ascontiguousarray(topics[positions].T), np.full((k, len(starts)), 1.0 / k)
        for _ in range(steps):
            parts = np.take(found, post, axis=1)
            parts *= given
            parts *= values / parts.sum(axis=0)
            found = np.add.reduceat(parts, starts, axis=1) + POST_PRIOR / k
            found /= found.sum(axis=0)
        mixtures[rows[starts]] = found.T
    return mixtures, parts


def _weighted_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, positions, values = vector_entries(vectors)
    return rows[values > 0], positions[values > 0], values[values > 0]


def feature_sums(features: DataFrame, topics, steps: int = STEPS) -> DataFrame:
    """The weight that all posts give each feature in each topic: ``index, t0, t1, ...``; ``topics`` is a broadcast."""
    names = [f"t{i}" for i in range(topics.value.shape[1])]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(topics.value.shape[::-1])
        for batch in batches:
            entries = _weighted_entries(batch.column(0))
            _, parts = _mixtures(entries, batch.num_rows, topics.value, steps)
            for total, part in zip(found, parts):
                np.add.at(total, entries[1], part)
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, found[:, used])], names=["index", *names])

    found = features.mapInArrow(sums, ", ".join(["index int", *(f"{n} double" for n in names)]))
    return found.groupBy("index").agg(*[F.sum(n).alias(n) for n in names])


class TermTopicsModel(Transformer, HasFeaturesCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted topics: adds each post's mixture as a vector."""

    k = Param(Params._dummy(), "k", "number of topics", typeConverter=TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "length of the feature vectors", typeConverter=TypeConverters.toInt)
    indices = Param(Params._dummy(), "indices", "features in use, ascending", typeConverter=TypeConverters.toListInt)
    sums = Param(Params._dummy(), "sums", "weight of each feature in use in every topic, one after another", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol: str = "features", outputCol: str = "topic_vector", k: int = 1, width: int = 0,
                 indices: list[int] | None = None, sums: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _used(self) -> tuple[np.ndarray, np.ndarray]:
        sums = np.array(self.getOrDefault(self.sums), np.float64).reshape(-1, self.getOrDefault(self.k))
        return np.array(self.getOrDefault(self.indices), np.int64), sums

    def describe(self, max_terms: int = 10) -> list[tuple[int, int, int, float]]:
        """The features with most weight in each topic: topic, rank from 1, feature, share of the topic."""
        indices, sums = self._used()
        shares = sums / sums.sum(axis=0)
        top = np.argsort(-shares, axis=0, kind="stable")[:max_terms]
        return [(t, rank, int(indices[i]), float(shares[i, t])) for t in range(top.shape[1]) for rank, i in enumerate(top[:, t], 1)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indices, used = self._used()
        sums = np.zeros((self.getOrDefault(self.width), used.shape[1]))
        sums[indices] = used
        topics = dataset.sparkSession.sparkContext.broadcast(_probabilities(sums))

        @F.arrow_udf(VectorUDT())
        def mixture(vectors: pa.Array) -> pa.Array:
            n = len(vectors)
            found, _ = _mixtures(_weighted_entries(vectors), n, topics.value)
            offsets = pa.array(np.arange(n + 1) * found.shape[1], pa.int32())
            return pa.StructArray.from_arrays(
                [pa.array(np.ones(n, np.int8)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(found.reshape(-1)))],
                names=["type", "size", "indices", "values"],
            )

        return dataset.withColumn(self.getOutputCol(), mixture(F.col(self.getFeaturesCol())))


class TermTopics(Estimator, HasFeaturesCol, HasOutputCol, HasMaxIter, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Fit ``k`` topics by expectation maximization.  The driver holds width x k numbers, so hash the terms."""

    k = Param(Params._dummy(), "k", "number of topics", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", outputCol: str = "topic_vector", k: int = 8, maxIter: int = 20, seed: int = 1):
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="topic_vector", k=8, maxIter=20, seed=1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TermTopicsModel:
        k, context = self.getOrDefault(self.k), dataset.sparkSession.sparkContext
        features = dataset.select(F.col(self.getFeaturesCol()).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first = features.first()
            width = first["features"].size if first else 1
            topics, sums = np.random.default_rng(self.getSeed()).uniform(0.5, 1.5, (width, k)), np.zeros((width, k))
            for i in range(self.getMaxIter()):
                shared = context.broadcast(topics)
                found = feature_sums(features, shared, STEPS if 4 * i >= 3 * self.getMaxIter() else EARLY_STEPS).toArrow()
                sums = np.zeros((width, k))
                sums[found["index"].to_numpy()] = np.column_stack([c.to_numpy() for c in found.columns[1:]])
                topics = _probabilities(sums)
                shared.unpersist()
        finally:
            features.unpersist()
        used = np.flatnonzero(sums.any(axis=1))
        return TermTopicsModel(featuresCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), k=k, width=width,
                               indices=used.tolist(), sums=sums[used].reshape(-1).tolist())
