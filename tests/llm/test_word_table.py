"""Texts encoded through the word table against the tokenizer library."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm.word_table import decode_ids, encode_texts, frequent_words

# Made-up odd texts: control strings, rare white space, characters that lower-case or compose oddly.
ODD = [
    None, "", " ", "a<|endoftext|>b <|endoftext|>", "it's  O'Rée \u00a0 x\u2003y\u3000 z\x1cq\x85w", "İstanbul ΣΑΣ ς",
    "\u0301 abc \u0301x e\u0301", "x" * 5000, "日本語のテキスト 文", "a\tb\rc\x0bd\x0ce\n\nf", "👩\u200d👩\u200d👧 ok\u200bz", "\x00a \x00", "don't'll 's", "4５",
]


@pytest.mark.parametrize("table_words", [1 << 18, 50, 0])
def test_ids_and_texts_equal_the_library(spark, sf0001, table_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()] + ODD
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + ODD[:4])], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, path, table_words=table_words).cache()
    expected, decoded = Counter(), Counter()
    for i, text in enumerate(texts + ODD[:4]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i, np.array(ids, "<u4").tobytes()] += 1
        decoded[i, library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.ids)) for r in encoded.collect()) == expected
    assert Counter((r.doc_id, r.decoded) for r in decode_ids(encoded, path).collect()) == decoded
    assert encode_texts(docs.limit(0), path, table_words=table_words).count() == 0


def test_the_most_frequent_words_fill_the_table(spark):
    texts = [("often " * 40 + "some some some once " + "x" * 99 + " " + "x" * 99,)]
    docs = spark.createDataFrame(texts, "text string")
    assert {r.word for r in frequent_words(docs).collect()} == {"often", "some"}
    assert {r.word for r in frequent_words(docs, 1).collect()} == {"often"}
    assert frequent_words(docs, 0).count() == 0


def test_ids_without_a_piece_are_skipped(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, np.array([320, 4_000_000_000, 320], "<u4").tobytes()), (2, None)]
    library = Tokenizer.from_file(path)
    got = {r.k: r.decoded for r in decode_ids(spark.createDataFrame(rows, "k long, ids binary"), path).collect()}
    assert got == {1: library.decode([320, 320]), 2: ""}
    with pytest.raises(ValueError):
        decode_ids(spark.createDataFrame(rows, "k long, ids binary"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
