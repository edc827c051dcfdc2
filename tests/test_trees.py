"""Trees over term counts against brute force."""

import numpy as np
from pyspark.ml.linalg import SparseVector

from postlens.operators import classify
from postlens.operators.trees import TermTrees, TermTreesModel


def _table(spark, rows):
    """Rows of (counts by feature, label)."""
    return spark.createDataFrame([(i, SparseVector(6, c), float(y)) for i, (c, y) in enumerate(rows)], ["id", "features", "label"])


def test_a_tree_tries_every_threshold(spark):
    # More counts than 32, so thresholds in bins would miss the one at 57.
    rows = [({2: float(v)}, v > 57) for v in range(1, 101) for _ in range(3)]
    table = _table(spark, rows)
    model = TermTrees(depth=1).fit(table)
    assert model.getOrDefault(model.thresholds) == [57.5]
    assert classify.predict(model, table, ["label"]).where("prediction != label").count() == 0


def test_the_first_split_gains_most(spark):
    chance = np.random.default_rng(3)
    rows = [({int(f): float(chance.integers(1, 4)) for f in np.flatnonzero(chance.random(6) < 0.4)}, chance.random() < 0.3) for _ in range(300)]
    dense = np.array([[c.get(f, 0.0) for f in range(6)] for c, _ in rows])
    labels = np.array([y for _, y in rows])

    def impurity(y):
        return len(y) * (1 - y.mean() ** 2 - (1 - y.mean()) ** 2)

    tried = {(f, t): impurity(labels[dense[:, f] > t]) + impurity(labels[dense[:, f] <= t])
             for f in range(6) for t in (0.5, 1.5, 2.5) if 0 < (dense[:, f] > t).sum() < 300}
    model = TermTrees(depth=1).fit(_table(spark, rows))
    found = (model.getOrDefault(model.splits)[2], model.getOrDefault(model.thresholds)[0])
    assert np.isclose(tried[found], min(tried.values()))


def test_a_forest_repeats_itself_and_can_be_stored(spark, tmp_path):
    rows = [({i % 6: 1.0, (i * 5 + 1) % 6: 2.0}, i % 6 < 3) for i in range(240)]
    table = _table(spark, rows)
    model = classify.fit("random_forest", table)
    model.write().save(str(tmp_path / "forest"))
    first = classify.predict(model, table, ["id", "label"]).orderBy("id").collect()
    again = classify.predict(classify.fit("random_forest", table), table, ["id", "label"]).orderBy("id").collect()
    stored = classify.predict(TermTreesModel.load(str(tmp_path / "forest")), table, ["id", "label"]).orderBy("id").collect()
    assert first == again == stored
    assert sum(r["prediction"] == r["label"] for r in first) > 200
