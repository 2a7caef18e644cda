"""Running a Python function over whole texts, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

TextFunction = Callable[[bytes], Any]

#: Maps A-Z to a-z and leaves every other byte, so that UTF-8 text stays valid.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def text_function(make: Callable[[], TextFunction], result: DataType | str) -> Callable[[Column], Column]:
    """A column function that applies ``make()`` to the UTF-8 bytes of each text.

    ``make`` runs once per task, where it can set up what all texts of the task share.  A
    null text is passed on as empty bytes.  For a struct result the function returns a
    tuple in field order.
    """
    kind = StructType.fromDDL(result) if isinstance(result, str) else result
    arrow = to_arrow_type(kind)
    names = kind.names if isinstance(kind, StructType) else None

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            rows = [function(text or b"") for text in batch.to_pylist()]
            if names is None:
                yield pa.array(rows, type=arrow)
            else:
                columns = zip(*rows, strict=True) if rows else ([] for _ in names)
                yield pa.StructArray.from_arrays(
                    [pa.array(list(c), type=arrow.field(i).type) for i, c in enumerate(columns)],
                    fields=list(arrow))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(run, kind)
    return lambda text: udf(text.cast("binary"))


def map_values(function: Callable[[Any], Any], result: DataType | str) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to each value as a Python object; null stays null."""
    kind = DataType.fromDDL(result) if isinstance(result, str) else result
    arrow = to_arrow_type(kind)

    def run(values: pa.Array) -> pa.Array:
        return pa.array([None if value is None else function(value) for value in values.to_pylist()], type=arrow)

    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def map_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[tuple]], schema: str,
             batch_rows: int = 1024) -> DataFrame:
    """What ``function`` makes of the rows of each partition, read in their order and not held."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(row for batch in batches for row in batch.to_pylist())
        while rows := [dict(zip(arrow.names, row, strict=True)) for row in islice(made, batch_rows)]:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, schema)


def by_document(docs: DataFrame, result: Column) -> DataFrame:
    """``doc_id`` with the fields of the struct column ``result``, one row per document."""
    return docs.select("doc_id", result.alias("_result")).select("doc_id", "_result.*")
