"""Labelled corpora: hydrate labels with archived posts, clean them, split them.

Hydration is the relational form of one lookup per labelled id: the archive is first
cut down to the labelled ids with a semi join, then reduced to the current copy of
each post, then joined to the label rows.  All three steps key on ``id``, so Spark
keeps one hash partitioning through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ascii_fold, normalize_text, social_tokens, strip_retweet
from postlens.sources.tables import POST_FIELDS, current_posts

VALID_LABELS = (0, 1)


def valid_labels(label_list: DataFrame) -> DataFrame:
    """Label rows whose label is 0 (real) or 1 (fake); null, 2 and others drop out."""
    return label_list.where(F.col("label").isin(*VALID_LABELS) & F.col("id").isNotNull())


def current_labelled_posts(label_list: DataFrame, archive: DataFrame, columns: list[str]) -> DataFrame:
    """Current archive rows (``id`` plus ``columns``) of the ids that carry a valid label."""
    labelled_ids = valid_labels(label_list).select("id")
    wanted = list(dict.fromkeys(["id", *columns, "fetched_at"]))
    candidates = archive.select(*wanted).join(labelled_ids, "id", "left_semi")
    return current_posts(candidates, [c for c in wanted if c != "fetched_at"])


def hydrate_labels(label_list: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per valid label row whose id is archived: id, label, list_name, text, lang, user_id."""
    posts = current_labelled_posts(label_list, archive, ["text", "lang", "user"])
    labels = valid_labels(label_list).select("id", F.col("label").cast("int").alias("label"), "list_name")
    return labels.join(posts, "id").select(
        "id", "label", "list_name", "text", "lang", F.col("user")["id"].alias("user_id")
    )


def build_labelled_corpus(label_list: DataFrame, archive: DataFrame) -> DataFrame:
    """The archived post of each valid label row, unchanged, plus ``label`` (1 fake, 0 real)."""
    posts = current_labelled_posts(label_list, archive, [c for c in POST_FIELDS if c != "id"])
    labels = valid_labels(label_list).select("id", F.col("label").cast("int").alias("label"))
    return labels.join(posts, "id").select(*POST_FIELDS, "label")


def clean_corpus_stages(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each cleaning stage side by side for posts with non-null text.

    The tokens pass through a generator of one element: Spark would repeat a plain
    expression, and the fold inside it, in every later filter and column.
    """
    texts = posts.where(F.col("text").isNotNull()).select(*(keep or ["id"]), normalize_text("text").alias("normalized"))
    folded = texts.withColumn("folded", ascii_fold("normalized"))
    tokens = folded.select("*", F.explode_outer(F.array(social_tokens("folded"))).alias("tokens"))
    return tokens.select("*", strip_retweet("tokens").alias("cut"), (F.size("tokens") > 0).alias("kept"))


def clean_corpus(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned training text: posts without tokens drop out; tokens joined by single spaces."""
    keep = keep or ["id"]
    stages = clean_corpus_stages(posts, keep)
    return stages.where("kept").select(*keep, F.array_join("cut", " ").alias("clean_text"))


def clean_training_corpus(labelled_corpus: DataFrame) -> DataFrame:
    """``id, label, clean_text`` for every labelled post that keeps at least one token."""
    return clean_corpus(labelled_corpus, ["id", "label"])


def split_side(id_col, seed: int = 1) -> F.Column:
    """``train`` or ``test``: the first 8 hex digits of md5("seed:id"), mod 100, below 80 is train."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < 80, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(samples: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``side``: a repeatable 80/20 split by a hash of seed and post id."""
    return samples.withColumn("side", split_side(F.col("id"), seed))


def union_corpora(corpora: DataFrame, names: list[str]) -> DataFrame:
    """Bag union of the listed corpora; a name listed twice contributes its rows twice.

    One scan: rows of listed corpora are repeated by how often their name is listed.
    """
    counts: dict[str, int] = {}
    for name in names:
        counts[name] = counts.get(name, 0) + 1
    listed = corpora.select("row_no", "corpus", "text")
    if not counts:
        return listed.limit(0)
    times = F.create_map(*[x for n, c in counts.items() for x in (F.lit(n), F.lit(c))])
    kept = listed.where(F.col("corpus").isin(*counts))
    copies = F.explode(F.array_repeat(F.lit(0), F.element_at(times, F.col("corpus"))))
    return kept.select("row_no", "corpus", "text", copies.alias("_copy")).drop("_copy")


def labelled_union(fake: DataFrame, real: DataFrame, text_col: str = "value") -> DataFrame:
    """Label fake lines 1.0 and real lines 0.0 and stack them: ``label, clean_text``."""
    f = fake.select(F.lit(1.0).alias("label"), F.col(text_col).alias("clean_text"))
    r = real.select(F.lit(0.0).alias("label"), F.col(text_col).alias("clean_text"))
    return f.unionByName(r)
