"""Fake/real post classifiers.

Training samples are cleaned token lines; features are counts of their tokens hashed
into 2^18 buckets.  A trained model is stored as a ``PipelineModel`` whose first
stage is the training cleaner, so scoring prepares raw text exactly as training did.
Naive Bayes in vocabulary mode is also expressed relationally (``naive_bayes_vocab``):
term counts are a group-by and scoring is a join, so no vocabulary passes through
the driver.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import session
from postlens.functions.text import clean_tokens, space_tokens
from postlens.operators.trees import TermTrees
from postlens.sources.sinks import materialize

CLASSIFIER_WIDTH = 1 << 18
ALGORITHMS = ["logistic_l2", "logistic_lbfgs", "naive_bayes", "linear_svm"]
# Naive Bayes scores closer than this are a tie (the tie goes to label 0).
SCORE_TIE = 1e-9


class TextCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Raw post text to the training cleaner's token list (saved with the model)."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "tokens"):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str = "text", outputCol: str = "tokens"):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.coalesce(F.col(self.getInputCol()), F.lit(""))
        return dataset.withColumn(self.getOutputCol(), clean_tokens(text))


# Naive Bayes smooths over every bucket of the hashed space, so it sees all 2^18
# buckets ("hashed").  The other models see only the buckets some training post uses
# ("features"): a bucket no training post uses gets weight 0 (or is never split on),
# so dropping it changes no prediction and shrinks every gradient from 2^18 values
# to the buckets in use.
FULL_WIDTH_ALGORITHMS = {"naive_bayes"}


def hasher(width: int = CLASSIFIER_WIDTH) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=width)


def featurize(samples: DataFrame, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """Hashed token counts (``hashed``) of cleaned lines; ``label`` becomes a double."""
    with_tokens = samples.withColumn("tokens", space_tokens(F.col("clean_text")))
    out = hasher(width).transform(with_tokens)
    return out.withColumn("label", F.col("label").cast("double"))


def features_col(algorithm: str) -> str:
    return "hashed" if algorithm in FULL_WIDTH_ALGORITHMS else "features"


def estimator(algorithm: str):
    """The estimator of one algorithm with its stated settings."""
    col = features_col(algorithm)
    if algorithm == "logistic_l2":
        return LogisticRegression(regParam=0.01, elasticNetParam=0.0, fitIntercept=False,
                                  standardization=False, maxIter=100, featuresCol=col)
    if algorithm == "logistic_lbfgs":
        return LogisticRegression(regParam=0.0, fitIntercept=False, maxIter=100, featuresCol=col)
    if algorithm == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol=col)
    if algorithm == "linear_svm":
        return LinearSVC(regParam=0.01, fitIntercept=False, standardization=False, maxIter=10, featuresCol=col)
    if algorithm == "decision_tree":
        return TermTrees(depth=5, featuresCol=col)
    if algorithm == "random_forest":
        return TermTrees(trees=16, depth=4, seed=1, featuresCol=col)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def fit(algorithm: str, train_features: DataFrame):
    return estimator(algorithm).fit(train_features)


def predict(model, features: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus an int ``prediction``."""
    out = model.transform(features)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def scoring_model(model, slicer=None, width: int = CLASSIFIER_WIDTH) -> PipelineModel:
    """A fitted classifier preceded by the cleaner, the hasher and, for models fitted on
    the buckets in use, the fitted ``slicer``: raw ``text`` in, ``prediction`` out."""
    stages = [TextCleaner(inputCol="text", outputCol="tokens"), hasher(width)]
    if model.getFeaturesCol() == "features":
        if slicer is None:
            raise ValueError("a model fitted on the buckets in use needs its slicer")
        stages.append(slicer)
    return PipelineModel(stages=[*stages, model])


def score_text(model: PipelineModel, posts: DataFrame, keep: list[str], out: str = "label") -> DataFrame:
    """Score raw texts with a stored scoring model; texts with no tokens get empty features."""
    scored = model.transform(posts)
    return scored.select(*keep, F.col("prediction").cast("int").alias(out))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n, accuracy (share predicted right), majority_rate (share of the larger class)."""
    right = (F.col("prediction") == F.col("label")).cast("long")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(right).alias("right"),
        F.sum((F.col("label") == 1).cast("long")).alias("ones"),
        F.sum((F.col("label") == 0).cast("long")).alias("zeros"),
    )
    n = F.col("n")
    return agg.select(
        n,
        F.when(n > 0, F.col("right") / n).alias("accuracy"),
        F.when(n > 0, F.greatest("ones", "zeros") / n).alias("majority_rate"),
    )


def fake_class_quality(predictions: DataFrame) -> DataFrame:
    """One row on the fake class (label 1): ``tp, fp, fn, tn, precision, recall, f1``.

    Rates whose denominator is zero are null.
    """
    pred, label = F.col("prediction"), F.col("label")
    agg = predictions.agg(
        F.sum(((pred == 1) & (label == 1)).cast("long")).alias("tp"),
        F.sum(((pred == 1) & (label == 0)).cast("long")).alias("fp"),
        F.sum(((pred == 0) & (label == 1)).cast("long")).alias("fn"),
        F.sum(((pred == 0) & (label == 0)).cast("long")).alias("tn"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("tp", "fp", "fn", "tn")])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    return agg.select(
        "tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"),
    )


def naive_bayes_vocab(train: DataFrame, test: DataFrame) -> DataFrame:
    """Multinomial naive Bayes, smoothing 1, one feature per distinct training token.

    ``train`` and ``test`` hold ``id, label, clean_text``.  A test row scores
    ln((n_c+1)/(n+2)) + sum of count * ln((N_ct+1)/(N_c+V)) over its tokens seen in
    training; the higher score wins and equal scores give 0.
    """
    terms = train.select("label", F.explode(space_tokens("clean_text")).alias("term"))
    term_counts = terms.groupBy("term").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("n0"),
        F.sum((F.col("label") == 1).cast("long")).alias("n1"),
    )
    # Stored, so that the join below can split the rows of a frequent term.
    spark = train.sparkSession
    term_counts = materialize(spark, term_counts, session.job_dir(spark, "naive_bayes_terms"))
    # Class sizes, occurrence totals and the vocabulary size are three numbers; they
    # are computed once and enter the weights as constants.
    totals = train.agg(
        F.sum((F.col("label") == 0).cast("long")).alias("rows0"),
        F.sum((F.col("label") == 1).cast("long")).alias("rows1"),
    ).first()
    occ = term_counts.agg(
        F.sum("n0").alias("occ0"), F.sum("n1").alias("occ1"), F.count(F.lit(1)).alias("vocab")
    ).first()
    rows0, rows1 = totals["rows0"] or 0, totals["rows1"] or 0
    occ0, occ1, vocab = occ["occ0"] or 0, occ["occ1"] or 0, occ["vocab"]
    weights = term_counts.select(
        "term",
        (F.log(F.col("n0") + 1) - F.lit(math.log(occ0 + vocab) if vocab else 0.0)).alias("w0"),
        (F.log(F.col("n1") + 1) - F.lit(math.log(occ1 + vocab) if vocab else 0.0)).alias("w1"),
    )
    # Keyed by id as well, so a text that many posts share stays spread.
    texts = test.select("id", "clean_text").distinct()
    text_terms = texts.select("id", "clean_text", F.explode(space_tokens("clean_text")).alias("term"))
    sums = text_terms.join(weights, "term").groupBy("id", "clean_text").agg(
        F.sum("w0").alias("s0"), F.sum("w1").alias("s1")
    )
    prior0 = F.lit(math.log(rows0 + 1) - math.log(rows0 + rows1 + 2))
    prior1 = F.lit(math.log(rows1 + 1) - math.log(rows0 + rows1 + 2))
    scored = test.join(sums, ["id", "clean_text"], "left")
    s0 = prior0 + F.coalesce(F.col("s0"), F.lit(0.0))
    s1 = prior1 + F.coalesce(F.col("s1"), F.lit(0.0))
    # Sums of logarithms depend on their order in the last bits; scores that differ
    # by less than SCORE_TIE count as equal, so the result does not depend on how
    # the rows were partitioned.
    return scored.select("id", "label", F.when(s1 - s0 > SCORE_TIE, 1).otherwise(0).alias("prediction"))

