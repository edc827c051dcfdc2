"""Jobs against SQL stating their results, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from postlens.plans import corpus, feed, posts
from postlens.plans import expected_sql as ref

TABLES = ["post_archive", "feed_lines", "label_list", "topic_corpora", "subscriptions"]
PAIRS = {
    "filter_language": (posts.filter_language, ref.POSTS_IN_LANGUAGE_SQL),
    "filter_bbox": (posts.filter_bbox, ref.POSTS_IN_WIDE_BOX_SQL),
    "filter_feed": (posts.filter_feed, ref.FEED_SUBSCRIPTION_SQL),
    "subscription_matches": (posts.subscription_matches, ref.SUBSCRIPTION_DELIVERIES_SQL),
    "hydrate_labels": (corpus.hydrate_labels, ref.HYDRATED_LABELS_SQL),
    "union_corpora": (corpus.union_corpora, ref.STACKED_CORPORA_SQL),
    "whitespace_tokens": (posts.whitespace_tokens, ref.WHITESPACE_TOKENS_SQL),
    "remove_stop_words": (posts.remove_stop_words, ref.WITHOUT_STOP_WORDS_SQL),
    "term_frequencies": (posts.term_frequencies, ref.TERM_COUNTS_SQL),
    "document_frequencies": (posts.document_frequencies, ref.DOCUMENT_FREQUENCIES_SQL),
    "tf_idf": (posts.tf_idf, ref.TERM_WEIGHTS_SQL),
    "strip_handles": (posts.strip_handles, ref.HANDLES_REMOVED_SQL),
    "normalize_text": (posts.normalize_text, ref.NORMALIZED_TEXT_SQL),
    "preview_posts": (feed.preview_posts, ref.FIRST_FEED_POSTS_SQL),
    "filter_available": (feed.filter_available, ref.AVAILABLE_RESPONSES_SQL),
    "scan_json_posts": (feed.scan_json_posts, ref.FEED_POST_IDS_SQL),
    "parse_posts": (feed.parse_posts, ref.FEED_POSTS_SQL),
    "geo_messages": (feed.geo_messages, ref.GEO_MESSAGES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = PAIRS[name]
    got = sorted(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    expected = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == expected
