"""Apply a Python function to one column inside tasks, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:long,length:long,period:long>>": pa.list_(
        pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    ),
}


def map_values(df: DataFrame, column: str, results: dict[str, str], make: Callable[[], Callable]) -> DataFrame:
    """Replace ``column`` by the columns ``results`` (name to type).

    ``make`` is called once per task and returns the function from one value of
    ``column`` to a tuple of results.  All other columns pass through unchanged.
    """
    carried = [f for f in df.schema.fields if f.name != column]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in carried] + [f"`{n}` {t}" for n, t in results.items()]
    )
    types = [_ARROW[t] for t in results.values()]
    names = [*(f.name for f in carried), *results]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for batch in batches:
            found = list(zip(*map(one, batch.column(len(carried)).to_pylist()))) or [()] * len(types)
            made = [pa.array(values, kind) for values, kind in zip(found, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carried)], *made], names=names)

    return df.select(*(f"`{f.name}`" for f in carried), column).mapInArrow(rows, schema)
