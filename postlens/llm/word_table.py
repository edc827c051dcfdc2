"""Encode texts into token ids through a table of their distinct words, and decode them.

The words of a corpus repeat, so the tokenizer has to see each only once.  Spark splits all
texts and counts their words; the most frequent ones are encoded once and make a table of
bounded size that every task gets.  A task puts the ids of the table in the places of the
words.  What is not in the table are words that the whole corpus holds a few times at
most: they are encoded where they stand, many at a time.  No text is ever shuffled.

Decoding picks the piece of each id from the vocabulary, whose size the tokenizer fixes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import run_folder, stored
from postlens.llm.tokens import load_tokenizer, packed_ids, read_definition

# Words of the table, and their greatest length: together they bound its size.
TABLE_WORDS = 1 << 18
WORD_LENGTH = 64
# Characters of text, or bytes of ids, that a task turns at a time.
_TOGETHER = 1_000_000


def split_words(text: str | None) -> list[str]:
    """The words of a text as Spark splits them: at spaces and line ends only.

    Rarer white space stays inside a word, where the tokenizer finds it.
    """
    return (text or "").replace("\n", " ").split(" ")


def frequent_words(docs: DataFrame, size: int = TABLE_WORDS, *, text_col: str = "text") -> DataFrame:
    """``word``: at most ``size`` words, those that occur most often in all texts.

    Words are taken by classes of like frequency, the most frequent first, as long as a
    class still fits whole; so no global order of the words is needed.
    """
    words = docs.select(F.explode(F.split(F.replace(text_col, F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.where(F.length("word").between(1, WORD_LENGTH)).groupBy("word").agg(F.count("*").alias("n"))
    repeated = counts.where("n > 1").select("word", F.floor(8 * F.log2("n")).alias("class"))
    repeated = stored(repeated, run_folder(docs.sparkSession, "word_table"), "words")
    lowest, taken = None, 0
    for r in repeated.groupBy("class").count().orderBy(F.desc("class")).collect():  # at most 8 * 64 rows
        taken += r["count"]
        if taken > size:
            break
        lowest = r["class"]
    return repeated.where(F.col("class") >= lowest if lowest is not None else F.lit(False)).select("word")


def encode_table(words: DataFrame, tokenizer_path: str, id_bytes: int = 4) -> dict[str, bytes]:
    """Each word with its ids."""
    definition = read_definition(tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            ids = pa.array(packed_ids(tokenizer, batch.column(0).to_pylist(), id_bytes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["word", "ids"])

    table = words.mapInArrow(rows, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def _slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the rows of a slice have ``_TOGETHER`` in all, or are one row."""
    ends, first = np.cumsum(sizes), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _TOGETHER, "right")))
        yield batch.slice(first, last - first)
        first = last


def map_last(df: DataFrame, column: str, made: pa.Field, sizes, make) -> DataFrame:
    """Add the column ``made`` from ``column``, slice by slice; ``make`` gives a task its function."""
    kind = {pa.binary(): "binary", pa.string(): "string"}[made.type]
    others = [f for f in df.schema.fields if f.name not in (column, made.name)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"`{made.name}` {kind}"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = make()
        for batch in batches:
            for part in _slices(batch, sizes(batch.column(len(others)))):
                columns = [*part.columns[: len(others)], turn(part.column(len(others)))]
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in others), made.name])

    return df.select(*(f"`{f.name}`" for f in others), column).mapInArrow(rows, schema)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, table_words: int = TABLE_WORDS, id_bytes: int = 4, text_col: str = "text"
) -> DataFrame:
    """Replace the text by its ``ids``, packed as little-endian unsigned integers of ``id_bytes`` bytes.

    The ids are those of the tokenizer without added special tokens.  The tokenizer must
    treat white space as nothing but a boundary of words.  A null text is empty and has no
    ids; repeated rows give repeated results, an empty table gives none, and other columns pass
    through, but for one called ``ids``, which is replaced.
    """
    definition = read_definition(tokenizer_path)
    table = encode_table(frequent_words(docs, table_words, text_col=text_col), tokenizer_path, id_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def make():
        tokenizer, known = load_tokenizer(definition), shared.value

        def turn(texts: pa.Array) -> pa.Array:
            cut = [split_words(t) for t in texts.to_pylist()]
            rare = list(set().union(*cut).difference(known))
            here = dict(zip(rare, packed_ids(tokenizer, rare, id_bytes)))
            find = lambda word: known.get(word) or here.get(word, b"")
            return pa.array([b"".join(map(find, words)) for words in cut], pa.binary())

        return turn

    return map_last(docs, text_col, pa.field("ids", pa.binary()), lambda texts: pc.fill_null(pc.binary_length(texts), 0), make)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace 32-bit ``ids`` by ``decoded``, the text that the tokenizer gives for them, special tokens included.

    For tokenizers without a decoder, whose pieces are joined by spaces.  Ids without a
    piece are skipped, and null ids give an empty text.
    """
    definition = read_definition(tokenizer_path)
    if json.loads(definition).get("decoder"):
        raise ValueError("the tokenizer has a decoder of its own")

    def make():
        vocabulary = {i: piece for piece, i in load_tokenizer(definition).get_vocab(with_added_tokens=True).items()}
        pieces = pa.array([vocabulary.get(i) for i in range(max(vocabulary) + 1)], pa.string())
        there = pieces.is_valid().to_numpy(zero_copy_only=False)

        def turn(packed: pa.Array) -> pa.Array:
            texts = [ids or b"" for ids in packed.to_pylist()]
            ids = np.frombuffer(b"".join(texts), "<u4")
            known = (ids < len(there)) & there[np.minimum(ids, len(there) - 1)]
            ends = np.cumsum([0, *map(len, texts)]) // 4
            ends = np.concatenate(([0], np.cumsum(known)))[ends]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(pa.array(ids[known])))
            return pc.binary_join(lists, " ")

        return turn

    return map_last(encoded, "ids", pa.field("decoded", pa.string()), lambda ids: pc.fill_null(pc.binary_length(ids), 0), make)
