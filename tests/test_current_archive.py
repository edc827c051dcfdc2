"""The written current archive gives the same posts as reducing the archive in place."""

from postlens import session
from postlens.plans import posts as post_jobs
from postlens.sources.tables import CURRENT_ARCHIVE_CACHE, current_archive_path


def test_cached_and_direct_reads_agree(spark, sf001):
    cached = sorted(tuple(r) for r in post_jobs.filter_feed(spark, sf001).collect())
    assert session.path_exists(spark, current_archive_path(spark, sf001) + "/_SUCCESS")
    spark.conf.set(CURRENT_ARCHIVE_CACHE, "false")
    try:
        direct = sorted(tuple(r) for r in post_jobs.filter_feed(spark, sf001).collect())
    finally:
        spark.conf.unset(CURRENT_ARCHIVE_CACHE)
    assert cached == direct


def test_publish_keeps_the_first_folder(spark):
    first = session.job_dir(spark, "publish-test")
    second = session.job_dir(spark, "publish-test")
    final = session.job_dir(spark, "publish-test")
    spark.range(3).write.parquet(first)
    spark.range(5).write.parquet(second)
    assert session.publish(spark, first, final) is True
    assert session.publish(spark, second, final) is False
    assert spark.read.parquet(final).count() == 3
    assert not session.path_exists(spark, second)
