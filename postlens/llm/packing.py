"""Pack documents into token windows of fixed length with a controlled mixture of sources.

Deficit round-robin, stated as an order: a source with share w that has already sent n
tokens is due again at n / w.  Taking chunks in the order of that due time is what the
round-robin does window by window, and a source's deficit is simply how far it lags, so
deficits carry over windows and partitions without any shared state.  Cutting the
ordered stream every ``window`` tokens fills every sequence but the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlens.llm.stored import run_folder, stored
from postlens.llm.tokens import WordIds, load_tokenizer, read_definition, task_memory
from postlens.llm.word_table import map_last, split_words
from postlens.operators.ordering import running_sum

# Tokens of the ordered stream that one sort handles.
SPAN = 1 << 20
# The least tokens of a turn: a source with a smaller part of a window takes turns less often.
LEAST_TURN = 64


def _packed_words(definition: str, kind: str) -> Callable[[list[str | None]], list[list[bytes]]]:
    """A function that gives the words of texts as ids of the number type ``kind``."""
    words = WordIds(load_tokenizer(definition), np.dtype(kind).itemsize)
    return lambda texts: words.by_word([split_words(t) for t in texts])


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, *, text_col: str = "text") -> DataFrame:
    """Replace the text by ``ids`` (packed little-endian, 2 or 4 bytes each) and ``n_tokens``.

    Every document ends with ``end_id``; a null text is empty and has only that.
    """
    definition = read_definition(tokenizer_path)
    largest = max(load_tokenizer(definition).get_vocab_size(), end_id + 1)
    size = 2 if largest <= 1 << 16 else 4

    def make():
        words = task_memory(("ids", hash(definition), size), lambda: _packed_words(definition, f"<u{size}"))
        return lambda texts: pa.array(map(b"".join, words(texts.to_pylist())), pa.binary())

    encoded = map_last(docs, text_col, pa.field("ids", pa.binary()), lambda texts: pc.fill_null(pc.binary_length(texts), 0), make)
    encoded = encoded.withColumn("ids", F.concat("ids", F.lit(end_id.to_bytes(size, "little"))))
    return encoded.withColumn("n_tokens", F.expr(f"length(ids) div {size}"))


def _stream_places(lengths: DataFrame, shares: DataFrame, window: int) -> DataFrame:
    """``uid, start, length, place``: the documents' tokens by turns, with their place in the mixed stream.

    A turn of a source is as long as its part of a window, so every window gets all sources.
    """
    turn = F.greatest(F.floor(F.col("share") * window), F.lit(min(LEAST_TURN, window))).cast("long")
    shares = shares.withColumn("turn", turn)
    sent = running_sum(lengths, ["source"], "uid", "n_tokens", "sent", inclusive=False)
    chunks = sent.join(shares, "source").select(
        "uid", "source", "n_tokens", "sent", "share", "turn",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.col("turn"))).alias("start"),
    )
    chunks = chunks.select(
        "uid", "source", "start", F.least(F.col("turn"), F.col("n_tokens") - F.col("start")).alias("length"),
        ((F.col("sent") + F.col("start")) / F.col("share")).alias("due"),
    ).withColumn("span", F.floor(F.col("due") / SPAN).cast("long"))
    spans = running_sum(chunks.groupBy("span").agg(F.sum("length").alias("n")), [], "span", "n", "before", inclusive=False, block=4096)
    earlier = Window.partitionBy("span").orderBy("due", "source", "uid", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = chunks.withColumn("within", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return placed.join(spans.select("span", "before"), "span").select(
        "uid", "start", "length", (F.col("before") + F.col("within")).alias("place")
    )


def _cut(packed: DataFrame, id_col: str, id_type: str) -> DataFrame:
    """One row per piece with its own ids as unsigned 32-bit little-endian integers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = {n: batch.column(n) for n in batch.schema.names}
            parents, parts, ids = [], [], []
            for i, (data, n, pieces) in enumerate(zip(b["ids"].to_pylist(), b["n_tokens"].to_pylist(), b["pieces"].to_pylist())):
                whole = np.frombuffer(data, f"<u{len(data) // n}").astype("<u4")
                for p in pieces:
                    parents.append(i)
                    parts.append((p["start"], p["length"], p["sequence_id"], p["offset"]))
                    ids.append(whole[p["start"] : p["start"] + p["length"]].tobytes())
            numbers = [pa.array(x, pa.int64()) for x in (zip(*parts) if parts else [()] * 4)]
            at = pa.array(parents, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b[id_col].take(at), b["source"].take(at), b["n_tokens"].take(at), *numbers, pa.array(ids, pa.binary())],
                names=[id_col, "source", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"],
            )

    return packed.select(id_col, "source", "ids", "n_tokens", "pieces").mapInArrow(
        rows,
        f"`{id_col}` {id_type}, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary",
    )


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int = 4096,
    end_id: int = 2,
    shares: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens; one row per piece.

    ``shares`` are the target token proportions by source; without them each source
    gets its share of the corpus, so that all last to the end.  Sources without a
    target follow at the smallest one.  A source sends its part of a window at a turn, so each
    window is off its target by no more than a turn or two.  A null source is a source of its
    own, repeated rows are packed each on their own, and an empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "packing")
    slim = docs.select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("_text")
    )
    encoded = encode_documents(slim, tokenizer_path, end_id, text_col="_text").withColumn("uid", F.monotonically_increasing_id())
    encoded = stored(encoded, folder, "encoded")
    lengths = encoded.select("uid", "source", "n_tokens")
    totals = lengths.groupBy("source").agg(F.sum("n_tokens").alias("n"))
    if shares:
        wanted = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        weights = totals.select("source", F.coalesce(wanted[F.col("source")], F.lit(min(shares.values()))).alias("share"))
    else:
        whole = totals.agg(F.sum("n")).first()[0] or 1
        weights = totals.select("source", (F.col("n") / F.lit(whole)).alias("share"))
    places = _stream_places(lengths, weights, window)

    end = F.col("place") + F.col("length")
    windows = places.select("*", F.explode(F.sequence(F.floor(F.col("place") / window), F.floor((end - 1) / window))).alias("sequence_id"))
    first = F.greatest(F.col("place"), F.col("sequence_id") * window)
    last = F.least(end, (F.col("sequence_id") + 1) * window)
    piece = F.struct(
        (F.col("start") + first - F.col("place")).alias("start"), (last - first).alias("length"),
        F.col("sequence_id"), (first - F.col("sequence_id") * window).alias("offset"),
    )
    pieces = windows.groupBy("uid").agg(F.collect_list(piece).alias("pieces"))
    kind = docs.schema[id_col].dataType.simpleString()
    return _cut(encoded.join(pieces.hint("merge"), "uid"), "_id", kind).withColumnRenamed("_id", id_col)
