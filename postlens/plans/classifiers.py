"""Fake/real classifier jobs: train on the labelled corpus, compare, store, score.

Training rows are the cleaned labelled corpus, split 80/20 by a hash of seed and id.
The split corpus is written once per version of the label list and archive and read
back by every job, so fits never recompute the hydration and cleaning.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from postlens import session
from postlens.operators import classify, corpus
from postlens.operators.features import ActiveFeatures
from postlens.plans.corpus import training_corpus
from postlens.sources import sinks
from postlens.sources.tables import read_current_posts

log = logging.getLogger(__name__)
SERVED_ALGORITHM = "logistic_lbfgs"
# Version of the stored served model's layout; a new layout trains a new model.
SERVED_MODEL_FORMAT = "v3"


SAMPLES_FORMAT = "v1"


def split_samples(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """The training corpus with its ``side``: hydrated, cleaned and split once per
    version of the label list and archive, written under the working folder and read
    back by every classifier job."""
    key = session.tables_fingerprint(spark, folder, ("label_list", "post_archive"))
    path = session.stable_dir(spark, "samples", SAMPLES_FORMAT, key, f"seed={seed}")
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        staged = session.job_dir(spark, "staging")
        corpus.train_test_split(training_corpus(spark, folder), seed).write.parquet(staged)
        session.publish(spark, staged, path)
    return spark.read.parquet(path)


class Split:
    """Hashed features of the train and test sides, persisted for repeated fits.

    ``hashed`` holds all 2^18 buckets; ``features`` only the buckets some training
    post uses (the fitted ``slicer``).
    """

    def __init__(self, samples: DataFrame):
        feats = classify.featurize(samples)
        train = feats.where(F.col("side") == "train")
        self.slicer = ActiveFeatures(inputCol="hashed", outputCol="features").fit(train)
        cols = ["id", "label", "text", "clean_text", "side", "hashed", "features"]
        self.train = self.slicer.transform(train).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        test = feats.where(F.col("side") == "test")
        self.test = self.slicer.transform(test).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(self, algorithm: str):
        return classify.fit(algorithm, self.train)

    def predict(self, model) -> DataFrame:
        out = classify.predict(model, self.test, ["id", "label"])
        return out.select("id", F.col("label").cast("int").alias("label"), "prediction")

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def _test_predictions(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    split = Split(split_samples(spark, folder))
    try:
        model = split.fit(algorithm)
        path = session.job_dir(spark, "predictions", algorithm)
        return sinks.materialize(spark, split.predict(model), path)
    finally:
        split.release()


def logistic_l2(spark: SparkSession, folder: str) -> DataFrame:
    """L2-regularized logistic regression (0.01, no intercept): test ``id, label, prediction``."""
    return _test_predictions(spark, folder, "logistic_l2")


def logistic_lbfgs(spark: SparkSession, folder: str) -> DataFrame:
    """Unregularized logistic regression (no intercept): test ``id, label, prediction``."""
    return _test_predictions(spark, folder, "logistic_lbfgs")


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM (hinge, L2 0.01, 10 iterations): test ``id, label, prediction``."""
    return _test_predictions(spark, folder, "linear_svm")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Gini decision tree of depth 5: test ``id, label, prediction``."""
    return _test_predictions(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """16-tree random forest of depth 4 (seeded): test ``id, label, prediction``."""
    return _test_predictions(spark, folder, "random_forest")


def naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes, one feature per distinct token: test ``id, label, prediction``."""
    samples = split_samples(spark, folder)
    train = samples.where(F.col("side") == "train")
    test = samples.where(F.col("side") == "test")
    return classify.naive_bayes_vocab(train, test)


def _compare(spark: SparkSession, split: Split, algorithms=classify.ALGORITHMS, parallelism: int = 4):
    """Fit each algorithm on the cached training side (up to ``parallelism`` at once)
    and score the test side."""

    def one(algorithm: str):
        model = split.fit(algorithm)
        stats = classify.accuracy(split.predict(model)).first()
        log.info("%s: accuracy %s on %s test rows", algorithm, stats["accuracy"], stats["n"])
        return algorithm, model, stats

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, list(algorithms)))
    rows = [(a, st["accuracy"], st["n"], st["majority_rate"]) for a, _, st in results]
    models = {a: m for a, m, _ in results}
    return rows, models


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of four classifiers on one split: ``algorithm, accuracy, n_test, majority_rate``."""
    split = Split(split_samples(spark, folder))
    try:
        rows, _ = _compare(spark, split)
    finally:
        split.release()
    return spark.createDataFrame(rows, "algorithm string, accuracy double, n_test bigint, majority_rate double")


def classifier_report(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """How well each classifier finds fake posts on the hold-out side.

    ``algorithm, n_test, accuracy, precision, recall, f1, tp, fp, fn, tn`` for the four
    compared algorithms plus the two tree models.  With fake posts a minority,
    precision and recall on the fake class say more than accuracy does.
    """
    algorithms = [*classify.ALGORITHMS, "decision_tree", "random_forest"]
    split = Split(split_samples(spark, folder))

    def one(algorithm: str):
        predictions = split.predict(split.fit(algorithm)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            acc = classify.accuracy(predictions).first()
            q = classify.fake_class_quality(predictions).first()
        finally:
            predictions.unpersist()
        return (algorithm, acc["n"], acc["accuracy"], q["precision"], q["recall"], q["f1"],
                q["tp"], q["fp"], q["fn"], q["tn"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, algorithms))
    finally:
        split.release()
    return spark.createDataFrame(
        rows,
        "algorithm string, n_test bigint, accuracy double, precision double, recall double, f1 double, "
        "tp bigint, fp bigint, fn bigint, tn bigint",
    )


def tune_classifier(spark: SparkSession, folder: str, strengths=(0.0, 0.001, 0.01, 0.1, 1.0), n_folds: int = 5,
                    model_path: str | None = None, parallelism: int = 4) -> DataFrame:
    """Choose the L2 strength of logistic regression by cross-validation on the training side.

    ``reg_param, cv_accuracy, chosen, test_accuracy, n_train, n_test``.  Only the chosen
    model, refitted on the whole training side, meets the test side; it is stored with
    its text preparation.  Rows of one post share a fold; ties go to the greater strength.
    """
    split = Split(split_samples(spark, folder))
    try:
        model = classify.estimator("logistic_l2")
        strengths = sorted(strengths, reverse=True)
        search = CrossValidator(
            estimator=model, estimatorParamMaps=[{model.regParam: s} for s in strengths], numFolds=n_folds,
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), foldCol="fold", parallelism=parallelism,
        )
        tuned = search.fit(split.train.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(n_folds)).cast("int")))
        chosen = tuned.bestModel.getRegParam()
        n_train, test = split.train.count(), classify.accuracy(split.predict(tuned.bestModel)).first()
        save_scoring_model(tuned.bestModel, model_path or session.job_dir(spark, "tuned_model"), split.slicer)
    finally:
        split.release()
    rows = [(s, float(a), s == chosen, test["accuracy"] if s == chosen else None, n_train, test["n"])
            for s, a in zip(strengths, tuned.avgMetrics)]
    return spark.createDataFrame(
        rows, "reg_param double, cv_accuracy double, chosen boolean, test_accuracy double, n_train bigint, n_test bigint"
    )


def save_scoring_model(model, path: str, slicer=None) -> PipelineModel:
    """Store a fitted classifier with its text preparation; returns the stored pipeline."""
    scoring = classify.scoring_model(model, slicer)
    scoring.write().save(path)
    return scoring


def train_and_compare(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Hydrate, clean, split, train four models, report accuracy, store the served model.

    The stored model is reloaded and must predict the test rows as the trained one did.
    """
    split = Split(split_samples(spark, folder))
    try:
        rows, models = _compare(spark, split)
        n_train = split.train.count()
        save_scoring_model(models[SERVED_ALGORITHM], model_path, split.slicer)
        mismatches = _reload_disagreements(spark, split, models[SERVED_ALGORITHM], model_path)
        if mismatches:
            raise RuntimeError(f"stored model disagrees with the trained one on {mismatches} rows")
    finally:
        split.release()
    out = [(a, acc, n_train, n, maj) for a, acc, n, maj in rows]
    return spark.createDataFrame(
        out, "algorithm string, accuracy double, n_train bigint, n_test bigint, majority_rate double"
    )


def _before_after(spark: SparkSession, split: Split, model, model_path: str) -> DataFrame:
    """Test rows with the trained model's prediction (``before``) and the stored one's (``after``).

    The stored model starts from the raw text, so this also checks that its preparation
    equals the training cleaner.
    """
    before = model.transform(split.test).select("id", "text", F.col("prediction").cast("int").alias("before"))
    before = sinks.materialize(spark, before, session.job_dir(spark, "reload_check"))
    reloaded = PipelineModel.load(model_path)
    return classify.score_text(reloaded, before, ["id", "before"], "after")


def _reload_disagreements(spark: SparkSession, split: Split, model, model_path: str) -> int:
    checked = _before_after(spark, split, model, model_path)
    return checked.where(F.col("before") != F.col("after")).count()


def train_and_compare_classifiers(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """From label list to compared classifiers; the served logistic model is stored.

    By default the model goes where ``served_model`` finds it (moved into place once
    written, unless a model for these tables is already there).
    """
    if model_path is not None:
        return train_and_compare(spark, folder, model_path)
    staged = session.job_dir(spark, "staging")
    out = train_and_compare(spark, folder, staged)
    session.publish(spark, staged, model_dir(spark, folder))
    return out


def model_dir(spark: SparkSession, folder: str) -> str:
    """Where the served model trained on ``folder``'s tables is stored."""
    key = session.tables_fingerprint(spark, folder, ("label_list", "post_archive"))
    return session.stable_dir(spark, "models", SERVED_MODEL_FORMAT, key, SERVED_ALGORITHM)


def served_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The stored served classifier for these tables; trained and stored on first use.

    A new model is written to a folder of its own and then moved into place, so
    concurrent first uses never see a half-written model.
    """
    path = model_dir(spark, folder)
    if not session.path_exists(spark, f"{path}/metadata"):
        split = Split(split_samples(spark, folder))
        staged = session.job_dir(spark, "staging")
        try:
            save_scoring_model(split.fit(SERVED_ALGORITHM), staged, split.slicer)
        finally:
            split.release()
        session.publish(spark, staged, path)
    return PipelineModel.load(path)


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every current post with text scored fake (1) or real (0) by the served model: ``id, label``."""
    model = served_model(spark, folder)
    posts = read_current_posts(spark, folder, ["id", "text"]).where(F.col("text").isNotNull())
    return classify.score_text(model, posts, ["id"])


def classifier_roundtrip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train hashed naive Bayes, store it with its preparation, reload it: ``id, before, after``."""
    model_path = model_path or session.job_dir(spark, "models", "naive_bayes")
    split = Split(split_samples(spark, folder))
    try:
        model = split.fit("naive_bayes")
        save_scoring_model(model, model_path, split.slicer)
        checked = _before_after(spark, split, model, model_path)
        return sinks.materialize(spark, checked, session.job_dir(spark, "roundtrip"))
    finally:
        split.release()


def fake_share_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, how many current posts the served classifier scores fake.

    ``user_id, screen_name, n_posts, n_fake, fake_share``; heavy posters of fake posts
    come first when sorted by ``n_fake``.  Authors are grouped with partial
    aggregation, so an account posting a large share of all posts costs one row per
    map task before the shuffle.
    """
    model = served_model(spark, folder)
    posts = read_current_posts(spark, folder, ["id", "text", "user"]).where(F.col("text").isNotNull())
    scored = classify.score_text(model, posts, ["id", F.col("user")["id"].alias("user_id"),
                                                F.col("user")["screen_name"].alias("screen_name")])
    per_author = scored.groupBy("user_id").agg(
        F.max("screen_name").alias("screen_name"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("label").cast("long").alias("n_fake"),
    )
    return per_author.withColumn("fake_share", F.col("n_fake") / F.col("n_posts"))
