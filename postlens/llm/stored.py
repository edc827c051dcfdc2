"""Written intermediate tables: they cut lineage and survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import session


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table ``folder/name`` and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder on the shared storage for one run of ``job``."""
    return session.job_dir(spark, "llm", job)


def row_key(*cols: str) -> Column:
    """A 64-bit key of a row's content; equal rows share it, nulls are allowed."""
    return F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in cols])
