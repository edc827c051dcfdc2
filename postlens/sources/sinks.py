"""Writers and readers for the files the jobs hand over.

All writers are distributed DataFrame writers; nothing is collected to the driver.
CSV is written and read with the same options: a doubled quote escapes a quote,
white space is kept, and quoted fields may span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.stories import map_features, parse_map_features

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Writing puts a null as an empty unquoted field and an empty string as "".  Reading
# maps only the unquoted empty field to null (through a marker no field can hold),
# so empty strings come back as empty strings.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null\u0000"}


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def sink_clean_text(corpus: DataFrame, path: str) -> None:
    """Write each cleaned line into the folder of its label (``label=0``, ``label=1``)."""
    corpus.select("label", "clean_text").write.mode("append").partitionBy("label").text(path)


def scan_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned corpus back: ``label`` (from the folder) and ``value`` (one line)."""
    df = spark.read.option("basePath", path).text(path)
    return df.select(F.col("label").cast("int").alias("label"), "value")


def sink_by_label(corpus: DataFrame, path: str) -> None:
    """Append labelled posts to a headed CSV dataset partitioned by label.

    Nested fields (user, geo, coordinates) are stored as JSON text.
    """
    out = corpus
    for c in ("user", "geo", "coordinates"):
        if c in out.columns:
            out = out.withColumn(c, F.to_json(c))
    out.write.mode("append").partitionBy("label").options(**CSV_OPTIONS).csv(path)


def read_by_label(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a dataset written by ``sink_by_label`` with the given flat schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """A readable headed CSV; multi-line text is quoted."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_results(df: DataFrame, path: str) -> None:
    """Every column, token lists and vectors included, as Parquet."""
    df.write.mode("errorifexists").parquet(path)


def sink_map_layer(spark: SparkSession, markers: DataFrame, path: str) -> DataFrame:
    """Write one GeoJSON point feature per line; return the lines parsed back."""
    map_features(markers).write.mode("errorifexists").text(path)
    return parse_map_features(spark.read.text(path))


def sink_map_layers(markers: DataFrame, path: str, by: str) -> None:
    """Write one map layer per value of ``by``, each in a folder of its own (``by=value``), as gzip files."""
    map_features(markers, by).write.mode("errorifexists").partitionBy(by).text(path, compression="gzip")
