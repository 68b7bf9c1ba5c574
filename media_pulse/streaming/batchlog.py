"""An append-only log of micro-batches in plain Parquet.

Each batch is written once, to a folder named after its id; a batch that is replayed after
a failure finds its folder complete and adds nothing.  A batch so costs what it holds, however
large the log is.  Readers decide what is current, for example the newest version of each key.

To keep the number of folders small, every ``fan_in`` batches are merged into one folder, every
``fan_in`` of those into a larger one, and so on, so a row is rewritten once per level.  A folder
is named after the first and last batch it covers and counts once it is complete; until then
readers use the smaller ones.  Nothing is replaced or deleted, so a stop at any point loses no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from media_pulse.session import list_folders, table_written

FAN_IN = 100


class BatchLog:
    """The log under ``folder``, with rows of ``schema``.

    ``compact`` drops rows that no reader needs any more when batches are merged."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType,
                 compact: Callable[[DataFrame], DataFrame], fan_in: int = FAN_IN):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark, self.folder, self.schema = spark, folder, schema
        self.compact, self.fan_in = compact, fan_in

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, then the merges that fall due with it."""
        self._write(rows, batch_id, batch_id)
        size = self.fan_in
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            self._write(self.compact(self._load(self._cover(first, batch_id))), first, batch_id)
            size *= self.fan_in

    def read(self) -> DataFrame:
        """All rows of all batches, but for those that merging dropped."""
        return self._load(self._cover())

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.folder}/{first}-{last}"
        if not table_written(self.spark, path):
            rows.write.mode("overwrite").parquet(path)

    def _load(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{first}-{last}" for first, last in spans])

    def _cover(self, start: int = 0, end: int | None = None) -> list[tuple[int, int]]:
        """The fewest complete folders that hold every batch from ``start`` to ``end`` once."""
        spans = [tuple(map(int, name.split("-"))) for name in list_folders(self.spark, self.folder)]
        chosen = []
        for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
            fits = first >= start and (end is None or last <= end)
            if fits and table_written(self.spark, f"{self.folder}/{first}-{last}"):
                chosen.append((first, last))
                start = last + 1
        return chosen
