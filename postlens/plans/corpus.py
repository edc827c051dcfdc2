"""Jobs that build, clean, store and split the labelled training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import session
from postlens.operators import corpus
from postlens.sources import sinks
from postlens.sources.tables import read_table

DEFAULT_CORPORA = ["politics", "products", "products", "weather"]


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_list", ["id", "label", "list_name"])


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_archive")


def hydrate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows joined to their archived posts: ``id, label, list_name, text, lang, user_id``."""
    return corpus.hydrate_labels(_labels(spark, folder), _archive(spark, folder))


def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus (archived post fields plus label), not yet written."""
    return corpus.build_labelled_corpus(_labels(spark, folder), _archive(spark, folder))


def build_labelled_corpus(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the labelled corpus as a headed CSV set per label (appended) and return its rows."""
    out_path = out_path or session.job_dir(spark, "labelled_corpus")
    rows = sinks.materialize(spark, labelled_corpus(spark, folder), f"{out_path}/rows")
    sinks.sink_by_label(rows, f"{out_path}/csv")
    return rows


def training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines of the labelled corpus: ``id, label, text, clean_text`` (not written)."""
    labelled = labelled_corpus(spark, folder).where(F.col("text").isNotNull())
    return corpus.clean_corpus(labelled, ["id", "label", "text"])


def clean_training_corpus(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean the labelled corpus, write one ASCII text folder per label, return the rows."""
    out_path = out_path or session.job_dir(spark, "training_corpus")
    rows = sinks.materialize(spark, training_corpus(spark, folder).drop("text"), f"{out_path}/rows")
    sinks.sink_clean_text(rows, f"{out_path}/text")
    return rows


def sink_clean_text(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned corpus as text folders per label: ``label, n_lines`` written."""
    out_path = out_path or session.job_dir(spark, "clean_text")
    rows = sinks.materialize(spark, training_corpus(spark, folder).drop("text"), f"{out_path}/rows")
    sinks.sink_clean_text(rows, f"{out_path}/text")
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_lines"))


def scan_text_corpus(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned corpus per label, then read every line back: ``label, value``."""
    out_path = out_path or session.job_dir(spark, "clean_text")
    rows = sinks.materialize(spark, training_corpus(spark, folder).drop("text"), f"{out_path}/rows")
    sinks.sink_clean_text(rows, f"{out_path}/text")
    return sinks.scan_text_corpus(spark, f"{out_path}/text")


def labelled_union(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Fake lines labelled 1.0 and real lines 0.0, read from the written corpus folders."""
    out_path = out_path or session.job_dir(spark, "clean_text")
    rows = sinks.materialize(spark, training_corpus(spark, folder).drop("text"), f"{out_path}/rows")
    sinks.sink_clean_text(rows, f"{out_path}/text")
    text = sinks.scan_text_corpus(spark, f"{out_path}/text")
    fake = text.where(F.col("label") == 1)
    real = text.where(F.col("label") == 0)
    return corpus.labelled_union(fake, real)


def sink_by_label(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Append the labelled corpus to a CSV dataset partitioned by label: ``label, n_rows``."""
    out_path = out_path or session.job_dir(spark, "by_label")
    rows = sinks.materialize(spark, labelled_corpus(spark, folder), f"{out_path}/rows")
    sinks.sink_by_label(rows, f"{out_path}/csv")
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))


def train_test_split(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """The side of every training row: ``id, label, side``."""
    return corpus.train_test_split(training_corpus(spark, folder), seed).select("id", "label", "side")


def union_corpora(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """The listed topical corpora stacked, duplicates kept: ``row_no, corpus, text``."""
    corpora = read_table(spark, folder, "topic_corpora", ["row_no", "corpus", "text"])
    return corpus.union_corpora(corpora, names or DEFAULT_CORPORA)
