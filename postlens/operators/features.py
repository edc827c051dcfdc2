"""Text features for clustering and topics.

Two forms of the same features:

* ``pyspark.ml`` stages (tokenizer, stop words, hashed counts, idf) for fitting
  models and saving them as pipelines;
* relational tables (``term_frequencies``, ``document_frequencies``, ``tf_idf``)
  with one feature per distinct term, computed with group-bys and a join so that no
  vocabulary is held by the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ASCII_SPACE_CHARS

# The 181 English stop words removed before clustering, compared ignoring case (the
# same words, in the same order, as Spark's built-in English list).
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom",
    "this", "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but",
    "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few",
    "more", "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't",
    "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would"
]
CLUSTER_WIDTH = 1 << 20
TOPIC_WIDTH = 1 << 18


def tokenizer(input_col: str = "text", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case and split at ASCII white space; empty pieces dropped."""
    return RegexTokenizer(
        inputCol=input_col, outputCol=output_col, pattern=ASCII_SPACE_CHARS, gaps=True,
        toLowercase=True, minTokenLength=1,
    )


def stop_word_remover(input_col: str = "tokens", output_col: str = "filtered") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=STOP_WORDS, caseSensitive=False)


def vector_entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and value of every stored entry of a batch of vectors, dense or sparse."""
    values = vectors.field("values")
    lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    positions = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False)[rows] == 0
    positions[sparse] = vectors.field("indices").flatten().to_numpy(zero_copy_only=False)
    return rows, positions, values.flatten().to_numpy(zero_copy_only=False)


def _offsets(rows: np.ndarray, n: int) -> pa.Array:
    """Where the lists of ``n`` rows begin and end, from the row of each item."""
    return pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n)))), pa.int32())


class KeptFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the vector positions ``indices`` (ascending), renumbered from 0.

    Only a row's own non-zero entries are looked up, a whole Arrow batch at a time, so
    the cost of a row does not depend on how many positions are kept.
    """

    indices = Param(Params._dummy(), "indices", "positions to keep, ascending", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol: str = "weighted", outputCol: str = "features", indices: list[int] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        kept = dataset.sparkSession.sparkContext.broadcast(np.asarray(self.getOrDefault(self.indices), dtype=np.int64))

        @F.arrow_udf(VectorUDT())
        def keep(vectors: pa.Array) -> pa.Array:
            positions, n = kept.value, len(vectors)
            rows, at, values = vector_entries(vectors)
            found = np.minimum(np.searchsorted(positions, at), len(positions) - 1)
            hit = (positions[found] == at) & (values != 0)
            offsets = _offsets(rows[hit], n)
            return pa.StructArray.from_arrays(
                [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, len(positions), np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(found[hit], pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(values[hit]))],
                names=["type", "size", "indices", "values"],
            )

        return dataset.withColumn(self.getOutputCol(), keep(F.col(self.getInputCol())))


class ActiveFeatures(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keep only the vector positions that are non-zero in some row of the fitting data.

    Hashed text features are wide (2^20) but few buckets occur.  Dropping positions
    that are zero in every row changes no Euclidean distance, dot product or mean, so
    k-means on the kept positions finds the same clusters, distances and costs, while
    its dense centres shrink from k x width to k x (buckets in use).  The fitted
    stage is a ``KeptFeatures``.
    """

    @keyword_only
    def __init__(self, inputCol: str = "weighted", outputCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        @F.arrow_udf("array<int>")
        def positions(vectors: pa.Array) -> pa.Array:
            rows, at, values = vector_entries(vectors)
            return pa.ListArray.from_arrays(_offsets(rows[values != 0], len(vectors)), pa.array(at[values != 0], pa.int32()))

        # At most one row per vector position reaches the driver.
        used = dataset.select(F.explode(positions(F.col(self.getInputCol()))).alias("i")).distinct()
        used = sorted(r["i"] for r in used.collect()) or [0]
        return KeptFeatures(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), indices=used)


class CompactIDF(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """IDF weighting that keeps only the buckets whose weight can be non-zero.

    One pass over the counts gives the document frequencies; a bucket no post uses,
    or whose idf is 0, is zero in every weighted vector, so dropping it changes no
    distance (see ``ActiveFeatures``) and needs no second pass.  The fitted stage is
    the ``IDFModel`` (output ``weighted``) followed by a ``KeptFeatures``.
    """

    minDocFreq = Param(Params._dummy(), "minDocFreq", "idf is 0 below this document frequency",
                       typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "tf", outputCol: str = "features", minDocFreq: int = 0):
        super().__init__()
        self._setDefault(minDocFreq=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        idf = IDF(inputCol=self.getInputCol(), outputCol="weighted",
                  minDocFreq=self.getOrDefault(self.minDocFreq)).fit(dataset)
        weights = idf.idf.toArray()
        used = np.flatnonzero(weights != 0.0)
        if idf.numDocs > 0:
            used = used[np.asarray(idf.docFreq, dtype=np.int64)[used] > 0]
        indices = used.tolist() or [0]
        slicer = KeptFeatures(inputCol="weighted", outputCol=self.getOutputCol(), indices=indices)
        return PipelineModel(stages=[idf, slicer])


def featurizer_stages(
    width: int = CLUSTER_WIDTH,
    weighting: str = "tfidf",
    min_doc_freq: int = 0,
    input_col: str = "text",
    compact: bool = True,
) -> list:
    """Tokenize, drop stop words, hash counts into ``width`` buckets, optionally weight by idf.

    The result column is ``features``; with ``compact`` the buckets no row uses are
    dropped (see ``ActiveFeatures``).
    """
    if weighting not in ("tfidf", "tf"):
        raise ValueError("weighting is 'tfidf' or 'tf'")
    weighted = weighting == "tfidf"
    counts_out = "tf" if (weighted or compact) else "features"
    stages = [
        tokenizer(input_col, "tokens"),
        stop_word_remover("tokens", "filtered"),
        HashingTF(inputCol="filtered", outputCol=counts_out, numFeatures=width),
    ]
    if weighted and compact:
        stages.append(CompactIDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq))
    elif weighted:
        stages.append(IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq))
    elif compact:
        stages.append(ActiveFeatures(inputCol="tf", outputCol="features"))
    return stages


def without_stop_words(tokens) -> F.Column:
    """A token list without English stop words, compared ignoring case (null-safe)."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(*STOP_WORDS))


def remove_stop_words(tokens_df: DataFrame, input_col: str = "tokens", output_col: str = "tokens") -> DataFrame:
    """Drop English stop words (ignoring case) from a token list column."""
    return tokens_df.withColumn(output_col, without_stop_words(input_col))


def term_frequencies(tokens_df: DataFrame, key: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """One row per (key, term) present: ``key, term, count``."""
    terms = tokens_df.select(key, F.explode(tokens_col).alias("term"))
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))


def document_frequencies(tf: DataFrame, n_docs, min_doc_freq: int = 0, key: str = "id") -> DataFrame:
    """Per term: ``df`` (documents containing it) and ``idf = ln((N+1)/(df+1))``, 0 below ``min_doc_freq``.

    ``n_docs`` is a Column (for instance a scalar subquery) or a number.
    """
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(n_docs)
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n + 1) / (F.col("df") + 1))
    return dfs.select("term", "df", F.when(F.col("df") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf"))


def tf_idf(tf: DataFrame, dfreq: DataFrame, key: str = "id") -> DataFrame:
    """``key, term, count, weight = count * idf``; no length normalization."""
    return tf.join(dfreq.select("term", "idf"), "term").select(
        key, "term", "count", (F.col("count") * F.col("idf")).alias("weight")
    )


# Groups of terms that are numbered apart from each other.
NUMBERING_GROUPS = 4096


def number_terms(terms: DataFrame) -> DataFrame:
    """Add ``index``, which numbers the distinct ``term`` values from 0 without gaps.

    Terms are numbered in groups by hash, and each group starts after the ones before, so
    no task and no driver holds the vocabulary.
    """
    grouped = terms.withColumn("_group", F.pmod(F.xxhash64("term"), F.lit(NUMBERING_GROUPS)))
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    # One row per group, whatever the size of the vocabulary.
    starts = sizes.select("_group", (F.sum("_n").over(Window.orderBy("_group")) - F.col("_n")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("term")) - 1
    numbered = grouped.withColumn("_place", place).join(F.broadcast(starts), "_group")
    return numbered.withColumn("index", (F.col("_start") + F.col("_place")).cast("int")).drop("_group", "_start", "_place")


def term_vectors(weights: DataFrame, size: int, key: str = "id") -> DataFrame:
    """One sparse vector per ``key`` from its rows ``index, weight``: ``key, features``."""

    @F.arrow_udf(VectorUDT())
    def vector(entries: pa.Array) -> pa.Array:
        offsets, flat = entries.offsets, entries.values
        n = len(entries)
        return pa.StructArray.from_arrays(
            [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)),
             pa.ListArray.from_arrays(offsets, flat.field("index")), pa.ListArray.from_arrays(offsets, flat.field("weight"))],
            names=["type", "size", "indices", "values"],
        )

    entries = F.sort_array(F.collect_list(F.struct("index", "weight")))
    return weights.groupBy(key).agg(entries.alias("_entries")).select(key, vector("_entries").alias("features"))


def hashed_terms(terms: DataFrame, width: int) -> DataFrame:
    """Add ``index``, the bucket into which ``HashingTF`` puts each ``term``."""

    @F.arrow_udf("int")
    def bucket(vectors: pa.Array) -> pa.Array:
        return vectors.field("indices").flatten()

    hashed = HashingTF(inputCol="_terms", outputCol="_counts", numFeatures=width).transform(terms.withColumn("_terms", F.array("term")))
    return hashed.withColumn("index", bucket("_counts")).drop("_terms", "_counts")
