"""Tables that streams keep current, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.storage import RunTable


class BatchTable:
    """The changes of every micro-batch, merged when the table is read.

    Each batch writes its own rows only, in a part of its own, so a replayed
    batch replaces what it wrote before.  ``merge`` combines rows of one key; it
    must give the same result in any order and grouping, like a sum, a maximum
    or a distinct.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.changes = RunTable(spark, path, StructType.fromDDL(schema))
        self.merge = merge

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.changes.write(rows.select(*self.changes.schema.names), f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The current table; empty before the first batch."""
        return self.merge(self.changes.read())
