"""Jobs over the post archive: text cleaning, tokens, term statistics and feed filters.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables as Parquet files,
works on the current archive (the latest copy of each post) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens import session
from postlens.functions import text as tx
from postlens.functions.dates import created_time
from postlens.operators import corpus, features, filters
from postlens.sources import sinks
from postlens.sources.tables import WIDE_BOX, read_current_posts, read_table, with_point


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_posts(spark, folder, ["id", "text"]).where(F.col("text").isNotNull())


def _value_job(spark, folder, fn) -> DataFrame:
    return _texts(spark, folder).select("id", fn(F.col("text")).alias("value"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased text with white space collapsed: ``id, value``."""
    return _value_job(spark, folder, tx.normalize_text)


def ascii_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Text folded to ASCII by compatibility decomposition: ``id, value``."""
    return _value_job(spark, folder, tx.ascii_fold)


def strip_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Text with @mentions removed, e-mail addresses kept: ``id, value``."""
    return _value_job(spark, folder, tx.strip_handles)


def reduce_lengthening(spark: SparkSession, folder: str) -> DataFrame:
    """Text with every run of a character cut to three: ``id, value``."""
    return _value_job(spark, folder, tx.reduce_lengthening)


def social_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Social-media tokens of each post: ``id, tokens``."""
    return _texts(spark, folder).select("id", tx.social_tokens(F.col("text")).alias("tokens"))


def strip_retweet(spark: SparkSession, folder: str) -> DataFrame:
    """Social tokens with a leading retweet marker cut: ``id, tokens``."""
    toks = social_tokens(spark, folder)
    return toks.select("id", tx.strip_retweet(F.col("tokens")).alias("tokens"))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned training text of every post that keeps a token: ``id, clean_text``."""
    return corpus.clean_corpus(_texts(spark, folder))


def clean_corpus_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning stages side by side: ``id, normalized, folded, tokens, cut, kept``."""
    return corpus.clean_corpus_stages(_texts(spark, folder))


def whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering tokens: lower case, split at white space: ``id, tokens``."""
    return _texts(spark, folder).select("id", tx.whitespace_tokens(F.col("text")).alias("tokens"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering tokens without English stop words: ``id, tokens``."""
    return features.remove_stop_words(whitespace_tokens(spark, folder))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term in each post: ``id, term, count``."""
    return features.term_frequencies(remove_stop_words(spark, folder))


def document_frequencies(spark: SparkSession, folder: str, min_doc_freq: int = 0) -> DataFrame:
    """Per term: posts containing it and its idf: ``term, df, idf``."""
    n_docs = _texts(spark, folder).select(F.count(F.lit(1))).scalar()
    return features.document_frequencies(term_frequencies(spark, folder), n_docs, min_doc_freq)


def tf_idf(spark: SparkSession, folder: str, min_doc_freq: int = 0) -> DataFrame:
    """Term counts weighted by idf: ``id, term, count, weight``.

    Counts and terms are stored first: posts are tokenized once, and a join of stored
    tables lets Spark split the rows of a term that most posts hold.
    """
    work = session.job_dir(spark, "tf_idf")
    tf = sinks.materialize(spark, term_frequencies(spark, folder), f"{work}/counts")
    n_docs = _texts(spark, folder).select(F.count(F.lit(1))).scalar()
    terms = features.document_frequencies(tf, n_docs, min_doc_freq)
    return features.tf_idf(tf, sinks.materialize(spark, terms, f"{work}/terms"))


def filter_language(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Current posts in one language: ``id, lang``."""
    posts = read_current_posts(spark, folder, ["id", "lang"])
    return filters.filter_language(posts, lang).select("id", "lang")


def filter_bbox(spark: SparkSession, folder: str, box=WIDE_BOX) -> DataFrame:
    """Geotagged current posts inside a box: ``id, lon, lat``."""
    posts = with_point(read_current_posts(spark, folder, ["id", "coordinates"]))
    return filters.filter_bbox(posts, box).select("id", "lon", "lat")


def filter_feed(spark: SparkSession, folder: str, lang: str = "en", box=WIDE_BOX, term: str = "#") -> DataFrame:
    """Posts the feed subscription delivers: ``id, in_box, has_term``."""
    posts = with_point(read_current_posts(spark, folder, ["id", "lang", "text", "coordinates"]))
    return filters.filter_feed(posts, lang, box, term).select("id", "in_box", "has_term")


def subscription_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored subscription, the archived posts it would deliver: ``sub_id, id``."""
    posts = with_point(read_current_posts(spark, folder, ["id", "lang", "text", "coordinates"]))
    subs = read_table(spark, folder, "subscriptions")
    return filters.subscription_matches(subs, posts)


def hashtag_trends(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The most used hashtags per creation day: ``day, rank, hashtag, n_posts``.

    Hashtags are the ``#`` tokens of the social tokenizer (lower case); a post counts
    once per hashtag.  Per day the ``top`` hashtags by posts are ranked, ties by name.
    Counting aggregates partially before its shuffle, and each day's ranking sorts
    only that day's distinct hashtags.
    """
    posts = read_current_posts(spark, folder, ["id", "text", "created_at"]).where(F.col("text").isNotNull())
    tags = posts.select(
        F.to_date(created_time(F.col("created_at"))).alias("day"),
        F.explode(F.array_distinct(F.filter(tx.social_tokens(F.col("text")), lambda t: t.startswith("#"))))
        .alias("hashtag"),
    )
    counts = tags.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("n_posts"), "hashtag"))
    )
    return ranked.where(F.col("rank") <= top).select("day", F.col("rank").cast("int"), "hashtag", "n_posts")


def post_density(spark: SparkSession, folder: str, cell: float = 1.0) -> DataFrame:
    """Geotagged posts per grid cell of ``cell`` degrees, for a density layer of the map.

    ``west, south`` (the cell's south-west corner) and ``n_posts``.
    """
    posts = with_point(read_current_posts(spark, folder, ["id", "coordinates"])).where(F.col("lon").isNotNull())
    cells = posts.select(
        (F.floor(F.col("lon") / cell) * cell).alias("west"), (F.floor(F.col("lat") / cell) * cell).alias("south")
    )
    return cells.groupBy("west", "south").agg(F.count(F.lit(1)).alias("n_posts"))
