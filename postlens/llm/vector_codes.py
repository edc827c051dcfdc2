"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

Vectors hold few distinct numbers per dimension once their components are integers.  A
task tabulates, for every distinct number of a dimension, its squared differences to all
codebook entries; the distance of a part to an entry is then a sum of table rows picked by
the numbers' codes, with no multiplication per vector.

A round of training is one pass over the vectors.  Tasks add up the parts of each entry,
so a round moves one row per component of the codebooks, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.stored import run_folder, stored

# Scaled components stay within this bound, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class CodebookSettings:
    """``parts`` equal parts, ``entries`` (at most 256) per part, components times ``scale`` rounded down."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of integers per vector; all vectors have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), -1)


def nearest_entries(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry (the first of equally near ones) and its squared distance.

    ``numbers`` is (vectors, dimensions); ``codebooks`` is (parts, entries, dimensions of a part).
    """
    parts, entries, size = codebooks.shape
    codes = np.zeros((len(numbers), parts), np.int64)
    errors = np.zeros((len(numbers), parts), np.int64)
    for part in range(parts):
        distances = np.zeros((len(numbers), entries), np.int64)
        for position in range(size):
            values, at = np.unique(numbers[:, part * size + position], return_inverse=True)
            table = (values[:, None] - codebooks[part, :, position]) ** 2
            distances += table[at]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad)


def _first_codebooks(kept: DataFrame, id_col: str, vector_col: str, settings: CodebookSettings) -> np.ndarray:
    first = kept.select(id_col, vector_col).orderBy(id_col, vector_col).limit(settings.entries).collect()
    if not first:
        return np.zeros((settings.parts, 0, 0), np.int64)
    length = len(first[0][1])
    if length % settings.parts or any(len(r[1]) != length for r in first):
        raise ValueError(f"vectors need one length that {settings.parts} parts divide")
    numbers = _integers(pa.array([r[1] for r in first], pa.list_(pa.float64())), settings.scale)
    return numbers.reshape(len(first), settings.parts, -1).transpose(1, 0, 2)


def _moved(kept: DataFrame, vector_col: str, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Each entry at the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, size = codebooks.shape
    books = kept.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, times = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            numbers = _integers(batch.column(0), scale)
            codes, _ = nearest_entries(numbers, books.value)
            slots = (codes + np.arange(parts) * entries).ravel()
            np.add.at(total, slots, numbers.reshape(-1, size))
            times += np.bincount(slots, minlength=len(times))
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(times[used], size))],
            names=["slot", "position", "total", "times"],
        )

    by_task = kept.select(vector_col).mapInArrow(sums, "slot long, position long, total long, times long")
    means = by_task.groupBy("slot", "position").agg(F.sum("total").alias("total"), F.sum("times").alias("times"))
    moved = codebooks.reshape(-1, size).copy()
    for r in means.collect():  # one row per component of the codebooks
        moved[r.slot, r.position] = r.total // r.times
    return moved.reshape(codebooks.shape)


def train_codebooks(
    kept: DataFrame, settings: CodebookSettings = CodebookSettings(), *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks (parts, entries, dimensions of a part) fitted on all vectors of ``kept``.

    The parts of the vectors with the smallest ids are the first entries; with fewer
    vectors than entries, the codebooks have fewer.
    """
    codebooks = _first_codebooks(kept, id_col, vector_col, settings)
    for _ in range(settings.rounds if codebooks.size else 0):
        codebooks = _moved(kept, vector_col, codebooks, settings.scale)
    return codebooks


def assign_codes(kept: DataFrame, codebooks: np.ndarray, scale: int = 256, *, vector_col: str = "embedding") -> DataFrame:
    """Replace the vector by its ``code``, one byte per part, and its ``error``, the squared distance to it."""
    carried = [f for f in kept.schema.fields if f.name != vector_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in carried), "code binary, error long"])
    books = kept.sparkSession.sparkContext.broadcast(codebooks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(_integers(batch.column(len(carried)), scale), books.value)
            code = pa.array(map(bytes, codes.astype(np.uint8)), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carried)], code, pa.array(errors.sum(axis=1))],
                names=[*(f.name for f in carried), "code", "error"],
            )

    return kept.select(*(f"`{f.name}`" for f in carried), vector_col).mapInArrow(rows, schema)


def compress_vectors(
    vectors: DataFrame,
    settings: CodebookSettings = CodebookSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that turn them back into vectors.

    Returns ``id, label, code, error`` and ``label_error``, the error of all vectors with
    that label.  Vectors that are null or hold a null, NaN or infinite component are left
    out.  Null labels are one label, repeated rows each get their code, an empty table
    gives no rows, and other columns are not read.  Scaled components beyond ``LARGEST`` count
    as ``LARGEST``; vectors of different lengths are an error.
    """
    kept = usable(vectors.select(id_col, label_col, vector_col), vector_col)
    codebooks = train_codebooks(kept, settings, id_col=id_col, vector_col=vector_col)
    if not codebooks.size:
        empty = kept.select(id_col, label_col, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty.withColumn("label_error", F.col("error")).limit(0), codebooks
    coded = assign_codes(kept, codebooks, settings.scale, vector_col=vector_col)
    coded = stored(coded, run_folder(vectors.sparkSession, "vector_codes"), "coded")
    by_label = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col(label_col).eqNullSafe(F.col("_label")), "left")
    return joined.drop("_label"), codebooks


def codebook_text(codebooks: np.ndarray) -> str:
    """All components by part, entry and position, in decimal and parted by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))
