"""Physical plans: scans read only the columns a job needs, and filters reach the scan."""

from postlens.plans import corpus, posts
from postlens.sources.tables import CURRENT_ARCHIVE_CACHE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_reads_two_columns(spark, sf001):
    plan = _plan(posts.filter_language(spark, sf001))
    assert "ReadSchema: struct<id:bigint,lang:string>" in plan


def test_uncached_archive_reduction_prunes_columns(spark, sf001):
    spark.conf.set(CURRENT_ARCHIVE_CACHE, "false")
    try:
        plan = _plan(posts.filter_language(spark, sf001))
    finally:
        spark.conf.unset(CURRENT_ARCHIVE_CACHE)
    assert "ReadSchema: struct<id:bigint,lang:string,fetched_at:timestamp>" in plan
    assert "partial_max_by" in plan


def test_label_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(corpus.hydrate_labels(spark, sf001))
    assert "PushedFilters: [In(label, [0,1]), IsNotNull(id)]" in plan
    assert "LeftSemi" in plan


def test_subscriptions_need_no_join(spark, sf001):
    plan = _plan(posts.subscription_matches(spark, sf001))
    assert "Join" not in plan and "Generate" in plan


def test_daily_top_hashtags_limit_before_the_shuffle(spark, sf001):
    plan = _plan(posts.hashtag_trends(spark, sf001))
    assert "WindowGroupLimit" in plan and "partial_count" in plan


def test_current_archive_reduction_combines_map_side(spark, sf001):
    from postlens.sources.tables import current_posts, read_table

    plan = _plan(current_posts(read_table(spark, sf001, "post_archive"), ["id", "text"]))
    assert "partial_max_by" in plan


def test_stop_words_are_a_hash_set_lookup(spark, sf001):
    plan = _plan(posts.remove_stop_words(spark, sf001))
    assert "INSET" in plan


def test_each_post_is_folded_and_tokenized_once(spark, sf001):
    plan = _plan(posts.clean_corpus(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("regexp_extract_all") == 1


def test_rows_of_a_frequent_term_are_split_in_the_join(spark, tmp_path):
    from postlens.operators import features

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        counts = spark.range(0, 60000, 1, 8).selectExpr(
            "id", "explode(array('common', concat('word', id % 5000))) AS term", "1L AS count"
        )
        counts.write.parquet(f"{tmp_path}/counts")
        tf = spark.read.parquet(f"{tmp_path}/counts")
        features.document_frequencies(tf, 60000).write.parquet(f"{tmp_path}/terms")
        weighted = features.tf_idf(tf, spark.read.parquet(f"{tmp_path}/terms"))
        assert len(weighted.collect()) == 120000
        assert "skew=true" in _plan(weighted)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
