"""Per-record Python callbacks, for logic that has no column expression.

The metrics never need these: every projection and filter they use is a
native ``Column`` expression (``select``, ``withColumns``, ``where``),
which stays in whole-stage code generation. These helpers exist for
record functions carried over from row-at-a-time jobs -- a function of a
dict returning a dict, or a predicate on a dict. They run in Python
workers over Arrow batches (``mapInArrow``), one partition at a time, so
the work stays distributed; they are still far slower than expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]


def map_records(df: DataFrame, fn: Callable[[Record], Record], schema: StructType) -> DataFrame:
    """Apply ``fn`` to every record; its results must fit ``schema``."""
    names = schema.fieldNames()
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [fn(rec) for rec in batch.to_pylist()]
            table = pa.Table.from_pylist([{n: r.get(n) for n in names} for r in out], schema=arrow_schema)
            yield from table.to_batches()

    return df.mapInArrow(run, schema)


def filter_records(df: DataFrame, predicate: Callable[[Record], bool]) -> DataFrame:
    """Keep the records for which ``predicate`` is true; columns unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array([bool(predicate(rec)) for rec in batch.to_pylist()], pa.bool_())
            yield batch.filter(keep)

    return df.mapInArrow(run, df.schema)
