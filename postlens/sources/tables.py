"""Schemas of the post tables and the reads every job starts from.

Tables are Parquet files named after the table inside one folder.  Reads select only
the columns a job needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens import session

POINT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)
USER = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())]
)

# The post as the feed and the lookup service deliver it.
POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", USER),
        T.StructField("geo", POINT),
        T.StructField("coordinates", POINT),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
    ]
)
POST_FIELDS = [f.name for f in POST.fields]

FEED_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The two standard feed subscriptions: (west, south, east, north) in degrees.
WIDE_BOX = (-130.0, -20.0, 100.0, 50.0)
USA_BOX = (-136.0, 15.0, -45.0, 55.0)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of the folder, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def current_posts(archive: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current archive: per post id, the copy with the greatest ``fetched_at``.

    Copies that share id and fetched_at are identical, so any of them may win.  The
    latest copy is picked with ``max_by``, which aggregates partially before the
    shuffle: an id fetched many times costs one row per map task, not one per copy.
    """
    wanted = [c for c in (columns or [c for c in archive.columns if c != "fetched_at"]) if c != "id"]
    if not wanted:
        return archive.select("id").where(F.col("id").isNotNull()).distinct()
    picked = (
        archive.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*wanted), F.col("fetched_at")).alias("_latest"))
    )
    return picked.select("id", *[F.col("_latest")[c].alias(c) for c in wanted])


# Session setting: "true" (default) keeps one written current archive per archive
# version and lets every job read it; "false" reduces the archive in each job.
CURRENT_ARCHIVE_CACHE = "spark.postlens.currentArchive.cache"
# Version of the written current archive's layout.
CURRENT_ARCHIVE_FORMAT = "v2"


def current_archive_path(spark: SparkSession, folder: str) -> str:
    """The written current archive of ``folder``'s ``post_archive`` (keyed by its version)."""
    key = session.tables_fingerprint(spark, folder, ("post_archive",))
    return session.stable_dir(spark, "current_archive", CURRENT_ARCHIVE_FORMAT, key)


def read_current_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The current copy of each post of ``folder``'s ``post_archive`` (``id`` plus ``columns``).

    Reducing the archive is a shuffle of the largest table.  By default it happens
    once per archive version: the first job writes the current archive under the
    working folder and every job reads the columns it needs from there.
    """
    cols = list(dict.fromkeys(["id", *(columns or POST_FIELDS)]))
    if spark.conf.get(CURRENT_ARCHIVE_CACHE, "true").lower() != "true":
        archive = read_table(spark, folder, "post_archive", [*cols, "fetched_at"])
        return current_posts(archive, cols)
    path = current_archive_path(spark, folder)
    if not session.path_exists(spark, f"{path}/_SUCCESS"):
        staged = session.job_dir(spark, "staging")
        current_posts(read_table(spark, folder, "post_archive"), POST_FIELDS).write.parquet(staged)
        session.publish(spark, staged, path)
    return spark.read.parquet(path).select(*cols)


def point_lon(point: Column) -> Column:
    """Longitude of a ``coordinates`` struct when it holds exactly two non-null values."""
    arr = point["coordinates"]
    ok = (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull()
    return F.when(ok, F.get(arr, 0))


def point_lat(point: Column) -> Column:
    """Latitude of a ``coordinates`` struct when it holds exactly two non-null values."""
    arr = point["coordinates"]
    ok = (F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull()
    return F.when(ok, F.get(arr, 1))


def with_point(df: DataFrame, point_col: str = "coordinates") -> DataFrame:
    """Add ``lon`` and ``lat`` from a ``[lon, lat]`` point struct."""
    return df.withColumn("lon", point_lon(F.col(point_col))).withColumn("lat", point_lat(F.col(point_col)))


def geotagged(df: DataFrame, point_col: str = "coordinates") -> DataFrame:
    """Keep posts whose point holds two non-null values; adds ``lon`` and ``lat``."""
    return with_point(df, point_col).where(F.col("lon").isNotNull())


def read_geotagged_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current geotagged posts with non-null text: ``id, text, lon, lat`` plus ``columns``."""
    extra = [c for c in (columns or []) if c not in ("id", "text", "coordinates")]
    posts = read_current_posts(spark, folder, ["id", "text", "coordinates", *extra])
    posts = geotagged(posts).where(F.col("text").isNotNull())
    return posts.select("id", "text", "lon", "lat", *extra)
