"""Merge-on-read tables whose update cost scales with micro-batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlake.operators.frames import any_of, empty_frame
from orderlake.sources import files

# Number of directories compacted into one. This must not change for the lifetime of a table.
FOLD_EVERY = 16
PAGE_ROWS = 1000
# A longer IN list would be pushed down to Parquet only as a min/max range filter.
_VALUES_PER_FILTER = 10


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as per-batch changes, which ``fold`` merges across consecutive batches.

    Each batch writes only its own directory, so replays are idempotent and readers see complete
    batches. Every 16th batch compacts the previous 15 into its directory, every 256th the previous
    255, and so on, so a reader scans a few dozen directories at most.

    Rows are sorted by ``clustered_by`` and written in small Parquet pages, so filtering on a few
    values of the first clustering column skips the remaining pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]
    clustered_by: Sequence[str] = ()

    def add(self, number: int, changes: DataFrame) -> DataFrame:
        """Write a batch's changes unless already committed, and return its directory's rows."""
        if not self._is_stored(number):
            df = changes.select(*self.schema.names)
            if to_compact := self._cover(_compaction_start_batch(number), number - 1):
                df = self.fold(df.unionByName(self._scan(to_compact)))
            if self.clustered_by:
                df = (df.orderBy if to_compact else df.sortWithinPartitions)(
                    *self.clustered_by
                )
            writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
            writer.parquet(self._folder(number), mode="overwrite")
            files.create_marker(self.spark, f"{self._folder(number)}/_STORED")
        return self._scan([number])

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch ``through``, which defaults to the latest committed batch."""
        if through is None:
            through = max(map(int, files.names(self.spark, self.path)), default=-1)
        numbers = self._cover(0, through)
        return (
            self.fold(self._scan(numbers)) if len(numbers) > 1 else self._scan(numbers)
        )

    def read_clusters(self, through: int, values: Sequence[int]) -> DataFrame:
        """Read rows for a few ``values`` of the first clustering column as of batch ``through``."""
        starts = range(0, len(values), _VALUES_PER_FILTER)
        chunks = (values[start : start + _VALUES_PER_FILTER] for start in starts)
        predicate = any_of(col(self.clustered_by[0]).isin(*chunk) for chunk in chunks)
        return self.fold(self._scan(self._cover(0, through)).filter(predicate))

    def _cover(self, first: int, last: int) -> list[int]:
        """Return the minimal list of batches whose directories cover ``first`` through ``last``."""
        numbers = []
        while last >= first:
            if self._is_stored(last):
                numbers.append(last)
                last = _compaction_start_batch(last)
            last -= 1
        return numbers

    def _scan(self, numbers: Sequence[int]) -> DataFrame:
        if not numbers:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, numbers))

    def _is_stored(self, number: int) -> bool:
        return files.exists(self.spark, f"{self._folder(number)}/_STORED")

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:010d}"


def _compaction_start_batch(number: int) -> int:
    span = 1
    while (number + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return number + 1 - span
