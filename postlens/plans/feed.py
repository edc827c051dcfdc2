"""Jobs over raw feed lines read as a batch: parse, filter and preview posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens import session
from postlens.sources import feed, sinks
from postlens.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines", ["seq", "received_at", "value"])


def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts of the feed; lines that are not posts are skipped."""
    return feed.parse_posts(_lines(spark, folder))


def scan_json_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every JSON-lines post: ``seq, id, text``."""
    return feed.scan_json_posts(_lines(spark, folder))


def geo_messages(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Posts with a point as ``{text, coordinates}`` messages: ``seq, text, lon, lat``.

    The messages are also written as JSON lines to ``out_path`` (a new folder under the
    session's working folder by default).
    """
    messages = feed.geo_messages(_lines(spark, folder))
    out_path = out_path or session.job_dir(spark, "geo_messages")
    feed.geo_message_json(messages).select("value").write.mode("errorifexists").text(out_path)
    return messages


def filter_available(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that hold a post (no error key): ``seq``."""
    return feed.filter_available(_lines(spark, folder)).select("seq")


def project_post_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven wanted fields of every available response, in fixed order."""
    return feed.project_post_fields(_lines(spark, folder))


def refresh_archive(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the archive brought up to date from the feed: new posts in, deleted posts out.

    The result has the columns of ``post_archive`` and one row per post id.
    """
    refreshed = feed.refreshed_archive(read_table(spark, folder, "post_archive"), _lines(spark, folder))
    return sinks.materialize(spark, refreshed, out_path or session.job_dir(spark, "refreshed_archive"))


def preview_posts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` valid posts by id: ``seq, id, text``."""
    return feed.preview_posts(_lines(spark, folder), n)
