"""Jobs over a folder of Parquet tables: ``documents``, ``benchmark``, ``pages``, ``conversations``,
``embeddings``.

Each job applies one operator of this subpackage with production settings to its whole
table and returns a row per document, page, piece or conversation.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import benchmark_index, chat_format, disclosure, licenses, main_text, packing, token_counts as counts, vector_codes, warc, word_table
from postlens.llm.near_duplicates import Similarity, near_duplicates
from postlens.llm.repetition import repetition_measures


def _tokenizer(name: str) -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the quality verdict of every document."""
    return repetition_measures(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 2-word shingles overlap by 80 percent or more."""
    return near_duplicates(_table(spark, folder, "documents"), Similarity(shingle=2, percent=80))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    return benchmark_index.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that disclose it, in every document."""
    return disclosure.find_personal_data(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in token sequences of 4096, mixed by source; a checksum stands for the ids."""
    pieces = packing.pack_mixture(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from its web archive."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples of all conversations, summed up per conversation from the output."""
    return chat_format.read_examples(chat_format.prefix_examples(_table(spark, folder, "conversations")))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as 16 codebook entries, and what the code loses; a checksum stands for the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    checksum = hashlib.sha256(vector_codes.codebook_text(codebooks).encode()).hexdigest()
    return coded.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, as checksums."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    encoded = word_table.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    summed = encoded.withColumn("n_tokens", F.expr("length(ids) div 4")).withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = word_table.decode_ids(summed, tokenizer)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
