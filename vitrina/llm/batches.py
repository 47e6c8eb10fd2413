"""Python over batches of rows, with the rows' own columns passed through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

#: Found pieces of a text: code points from ``start`` to ``end`` (exclusive).
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

#: Parts of a document's token ids, each with its checksum.
ID_PIECES = "array<struct<ids_crc32:long,ids:binary>>"

_ARROW = {
    ID_PIECES: pa.list_(pa.struct([("ids_crc32", pa.int64()), ("ids", pa.binary())])),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    SPANS: pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])),
}


def add_columns(
    df: DataFrame,
    inputs: list[str],
    function: Callable[..., Iterable[tuple]],
    columns: dict[str, str],
    at_once: int = 10_000,
) -> DataFrame:
    """``df`` with ``columns`` (name to type), which ``function`` makes from ``inputs``.

    The function gets a list of values per input column and gives one tuple per
    row.  Other columns never become Python values.  At most ``at_once`` rows are
    given together, which bounds the memory that large results take."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
            rows = list(function(*(batch.column(name).to_pylist() for name in inputs)))
            made = zip(*rows) if rows else ([] for _ in columns)
            arrays = [pa.array(values, type=_ARROW[kind]) for values, kind in zip(made, columns.values())]
            yield pa.RecordBatch.from_arrays(batch.columns + arrays, names=[*batch.schema.names, *columns])

    made = [StructField(name, DataType.fromDDL(kind)) for name, kind in columns.items()]
    return df.mapInArrow(run, StructType([*df.schema, *made]))
