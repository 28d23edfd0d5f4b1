"""Row-wise Arrow stages: a small Python function per row, in batches of bounded size."""

from __future__ import annotations

from typing import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

ROWS_PER_BATCH = 4000


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]], schema: str) -> DataFrame:
    """Apply a function to every row and collect the tuples that it yields.

    ``make`` runs once per task and returns the function, which takes the
    columns of ``df`` in order. Values are read one row at a time, so memory
    holds one input batch and at most ``ROWS_PER_BATCH`` results.
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each, rows = make(), []
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
        for batch in batches:
            for i in range(batch.num_rows):
                rows.extend(each(*(c[i].as_py() for c in batch.columns)))
                if len(rows) >= ROWS_PER_BATCH:
                    yield pack()
                    rows = []
        if rows:
            yield pack()

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, make: Callable[[], Callable[..., bool]]) -> DataFrame:
    """The rows of ``df`` whose value in ``column`` passes a test, all columns kept.

    ``make`` runs once per task and returns the test. Rows are not shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column))
            yield batch.filter(pa.array([passes(v.as_py()) for v in values], type=pa.bool_()))

    return df.mapInArrow(run, df.schema)
