"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

ROWS_AT_A_TIME = 256


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One output row per input row: function gets the row's values and returns the new ones."""
    return map_blocks(df, lambda *columns: zip(*map(function, *columns), strict=True), schema)


def map_blocks(
    df: DataFrame, function: Callable[..., object], schema: str, rows: int = ROWS_AT_A_TIME
) -> DataFrame:
    """function gets the columns of up to `rows` rows as lists and returns the new columns.

    Small blocks bound what a task holds, however long the texts are.
    """
    # A running session is needed to read a DDL string; the Arrow schema then travels alone.
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    arrow = to_arrow_schema(parsed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                columns = [
                    x if isinstance(x, pa.Array) else pa.array(x, field.type)
                    for x, field in zip(function(*(c.to_pylist() for c in part.columns)), arrow, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)
