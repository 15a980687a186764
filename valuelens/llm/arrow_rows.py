"""Rows that a task builds one by one, handed out as record batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_CHARS = 4 << 20
ROW_CHARS = 100


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


class RowBatches:
    def __init__(self, schema: pa.Schema):
        self._schema, self._rows, self._chars = schema, [], 0

    def add(self, row: tuple, chars: int = 0) -> None:
        """Add a row that holds about ``chars`` characters of text."""
        self._rows.append(row)
        self._chars += chars + ROW_CHARS

    def take(self) -> Iterator[pa.RecordBatch]:
        """The rows so far, if they fill a batch."""
        if self._chars >= BATCH_CHARS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self._rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self._rows), self._schema)]
            self._rows, self._chars = [], 0
            yield pa.RecordBatch.from_arrays(columns, schema=self._schema)
