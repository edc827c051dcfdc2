"""Decision trees over wide, sparse term counts.

``pyspark.ml``'s trees turn every row into one number per feature, so their work is rows x
width.  Here each level of all trees is one aggregation over the counts that rows do have:
per node, feature and count, how many rows of each class.  Rows without a feature are what is
left of the node.  Every threshold between two counts is tried, on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.features import vector_entries

# Share of the rows that a tree of a forest draws 0, 1, 2, ... times at most (Poisson, mean 1).
DRAWS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


def _leaves(splits: dict[tuple[int, int], tuple[int, float]], n_trees: int, depth: int, entries, n: int) -> np.ndarray:
    """The node that each of ``n`` rows reaches in each tree.

    ``splits`` has feature and threshold by tree and node; the root is node 1, and node i has
    the children 2i (count up to the threshold) and 2i + 1.
    """
    used = np.unique([f for f, _ in splits.values()]).astype(np.int64)
    counts = np.zeros((n, len(used) + 1))
    if len(used):
        rows, positions, values = entries
        found = np.minimum(np.searchsorted(used, positions), len(used) - 1)
        hit = used[found] == positions
        counts[rows[hit], found[hit]] = values[hit]
    column = np.full((n_trees, 2 << depth), -1)
    threshold = np.zeros((n_trees, 2 << depth))
    for (tree, node), (feature, at) in splits.items():
        column[tree, node], threshold[tree, node] = np.searchsorted(used, feature), at
    reached = np.ones((n, n_trees), np.int64)
    for tree in range(n_trees):
        for _ in range(depth):
            node = reached[:, tree]
            above = counts[np.arange(n), column[tree, node]] > threshold[tree, node]
            reached[:, tree] = np.where(column[tree, node] >= 0, 2 * node + above, node)
    return reached


def _draws(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row: the same for the same row, tree and seed."""
    x = ids.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWS, (x ^ (x >> np.uint64(31))) / 2.0**64)


class TermTreesModel(Transformer, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees: the majority of their votes, where a tie gives 0."""

    trees = Param(Params._dummy(), "trees", "number of trees", typeConverter=TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "greatest depth", typeConverter=TypeConverters.toInt)
    splits = Param(Params._dummy(), "splits", "tree, node and feature of every split, one after another", typeConverter=TypeConverters.toListInt)
    thresholds = Param(Params._dummy(), "thresholds", "threshold of every split", typeConverter=TypeConverters.toListFloat)
    positive = Param(Params._dummy(), "positive", "tree and number of the nodes that vote 1, one after another", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", trees: int = 1, depth: int = 0, splits: list[int] | None = None,
                 thresholds: list[float] | None = None, positive: list[int] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_trees, depth = self.getOrDefault(self.trees), self.getOrDefault(self.depth)
        flat = iter(self.getOrDefault(self.splits))
        splits = {(t, i): (f, at) for t, i, f, at in zip(flat, flat, flat, self.getOrDefault(self.thresholds))}
        votes = np.zeros((n_trees, 2 << depth), np.int64)
        positive = np.array(self.getOrDefault(self.positive), np.int64).reshape(-1, 2)
        votes[positive[:, 0], positive[:, 1]] = 1

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            reached = _leaves(splits, n_trees, depth, vector_entries(vectors), len(vectors))
            ones = votes[np.arange(n_trees), reached].sum(axis=1)
            return pa.array((2 * ones > n_trees).astype(np.float64))

        return dataset.withColumn(self.getPredictionCol(), predict(F.col(self.getFeaturesCol())))


class TermTrees(Estimator, HasFeaturesCol, HasLabelCol):
    """Gini trees for labels 0 and 1 over features that are never negative.

    A single tree sees all rows and features.  Each tree of a forest draws its rows with
    replacement and each node its features: the square root of their number.
    """

    def __init__(self, featuresCol: str = "features", trees: int = 1, depth: int = 5, seed: int = 1):
        super().__init__()
        self._set(featuresCol=featuresCol)
        self.trees, self.depth, self.seed = trees, depth, seed

    def _fit(self, dataset: DataFrame) -> TermTreesModel:
        rows = dataset.select(
            F.monotonically_increasing_id().alias("row"), F.col(self.getLabelCol()).cast("double").alias("label"),
            F.col(self.getFeaturesCol()).alias("features"),
        )
        first = rows.first()
        width = first["features"].size if first else 0
        splits: dict[tuple[int, int], tuple[int, float]] = {}
        whole = self._counts(rows, width, splits, None).groupBy("tree").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
        level = sizes = {(r["tree"], 1): (r["n"], r["ones"]) for r in whole.collect()}
        for _ in range(self.depth):
            level = {at: (n, ones) for at, (n, ones) in level.items() if 0 < ones < n}
            if not level:
                break
            best, level = self._best_splits(rows, width, splits, level), {}
            for r in best:
                n, ones = sizes[r["tree"], r["node"]]
                splits[r["tree"], r["node"]] = (r["feature"], r["threshold"])
                level[r["tree"], 2 * r["node"]] = (n - r["n"], ones - r["ones"])
                level[r["tree"], 2 * r["node"] + 1] = (r["n"], r["ones"])
            sizes = sizes | level
        return TermTreesModel(
            featuresCol=self.getFeaturesCol(), trees=self.trees, depth=self.depth,
            splits=[int(x) for (t, i), (f, _) in splits.items() for x in (t, i, f)], thresholds=[at for _, at in splits.values()],
            positive=[x for at, (n, ones) in sizes.items() if 2 * ones > n for x in at],
        )

    def _counts(self, rows: DataFrame, width: int, splits: dict, level: dict | None) -> DataFrame:
        """Drawn rows and those of class 1 by ``tree, node, feature, value``, summed up per batch.

        Only nodes of ``level`` and their features count; without ``level``, whole rows do (feature -1).
        """
        n_trees, depth, seed = self.trees, self.depth, self.seed
        nodes = sorted(level or {})

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chosen: dict[tuple[int, int], np.ndarray] = {}
            for batch in batches:
                n, ids = batch.num_rows, batch.column("row").to_numpy()
                ones = batch.column("label").to_numpy() == 1
                row, feature, value = entries = vector_entries(batch.column("features"))
                reached = _leaves(splits, n_trees, depth, entries, n) if level else np.ones((n, n_trees), np.int64)
                for tree in range(n_trees):
                    drawn = _draws(ids, tree, seed) if n_trees > 1 else np.ones(n, np.int64)
                    if level is None:
                        yield _batch(tree, 1, np.array([-1]), np.zeros(1), np.array([drawn.sum()]), np.array([drawn[ones].sum()]))
                        continue
                    for node in (i for t, i in nodes if t == tree):
                        here = ((reached[:, tree] == node) & (drawn > 0))[row] & (value > 0)
                        if n_trees > 1:
                            if (tree, node) not in chosen:
                                of_node = np.random.default_rng((seed, tree, node))
                                chosen[tree, node] = np.zeros(width, bool)
                                chosen[tree, node][of_node.choice(width, int(np.ceil(np.sqrt(width))), replace=False)] = True
                            here &= chosen[tree, node][feature]
                        of = row[here]
                        yield _batch(tree, node, feature[here], value[here], drawn[of], drawn[of] * ones[of])

        return rows.mapInArrow(counted, "tree int, node int, feature int, value double, n long, ones long")

    def _best_splits(self, rows: DataFrame, width: int, splits: dict, level: dict) -> list:
        """Per node of ``level`` that gains by a split: ``tree, node, feature, threshold`` and the rows above it."""
        counts = self._counts(rows, width, splits, level).groupBy("tree", "node", "feature", "value").agg(
            F.sum("n").alias("n"), F.sum("ones").alias("ones"))
        by_feature = Window.partitionBy("tree", "node", "feature").orderBy(F.desc("value"))
        above = by_feature.rowsBetween(Window.unboundedPreceding, 0)
        nodes = rows.sparkSession.createDataFrame([(t, i, n, ones) for (t, i), (n, ones) in level.items()], "tree int, node int, n_all long, ones_all long")
        tried = counts.select(
            "tree", "node", "feature", F.sum("n").over(above).alias("n"), F.sum("ones").over(above).alias("ones"),
            ((F.col("value") + F.coalesce(F.lead("value").over(by_feature), F.lit(0.0))) / 2).alias("threshold"),
        ).join(F.broadcast(nodes), ["tree", "node"]).where("n < n_all")

        def gini(n, ones):
            return F.lit(1.0) - ((n - ones) / n) * ((n - ones) / n) - (ones / n) * (ones / n)

        n, ones, n_all, ones_all = (F.col(c) for c in ("n", "ones", "n_all", "ones_all"))
        gain = gini(n_all, ones_all) - (n_all - n) / n_all * gini(n_all - n, ones_all - ones) - n / n_all * gini(n, ones)
        # Of equal gains, the first feature and its least threshold win.
        order = F.struct(gain.alias("gain"), (-F.col("feature")).alias("f"), (-F.col("threshold")).alias("t"))
        best = tried.withColumn("order", order).where("order.gain > 0").groupBy("tree", "node").agg(
            F.max_by(F.struct("feature", "threshold", "n", "ones"), "order").alias("best"))
        return best.select("tree", "node", "best.*").collect()


def _batch(tree: int, node: int, feature: np.ndarray, value: np.ndarray, n: np.ndarray, ones: np.ndarray) -> pa.RecordBatch:
    size = len(feature)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(size, tree, np.int32)), pa.array(np.full(size, node, np.int32)), pa.array(feature, pa.int32()),
         pa.array(value, pa.float64()), pa.array(n, pa.int64()), pa.array(ones, pa.int64())],
        names=["tree", "node", "feature", "value", "n", "ones"],
    )
