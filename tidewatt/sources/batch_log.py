"""A log-structured table for streaming appends, whose write cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewatt.operators.columns import union_all
from tidewatt.sources.tables import Table, VersionedOutput, records_to_dataframe

FAN_IN = 8


@dataclass(frozen=True)
class BatchLog:
    """A log in which each batch writes one segment, and ``resolve`` merges any set of rows into their net result.

    Every ``FAN_IN``-th batch compacts the segments since the last compaction, every ``FAN_IN**2``-th compacts those,
    and so on. Each row is therefore rewritten O(log n) times, and the few active segments can be derived from the
    batch number without listing files. A batch that is replayed after a restart overwrites its own segment.
    """

    spark: SparkSession
    path: str
    schema: str
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Append the rows of a batch. Batch IDs start at 0, and every batch must be appended, even if it is empty."""
        segments_to_compact = set(_active_segments(batch_id)) - set(
            _active_segments(batch_id + 1)
        )
        existing_df = self._rows_of(sorted(segments_to_compact))
        self._segment(batch_id + 1).write(
            self.resolve(existing_df.union(batch_df.select(*existing_df.columns)))
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the unresolved rows of all earlier batches, so that callers can filter before applying ``resolve``."""
        return self._rows_of(_active_segments(batch_id))

    def read(self) -> DataFrame:
        """Return the resolved table as of the latest batch."""
        return self.resolve(self.before(max(self._written(), default=0)))

    def superseded(self) -> list[str]:
        """Return the segment directories that are no longer needed for reads or for replaying the latest batch."""
        committed = self._written()
        latest = max(committed, default=1)
        return [
            self._segment(end).path
            for end in sorted(
                committed - {*_active_segments(latest), *_active_segments(latest - 1)}
            )
        ]

    def _written(self) -> set[int]:
        markers = VersionedOutput(self.spark, self.path).matching(
            "through-*/v[0-9]*/_SUCCESS"
        )
        return {
            int(marker.split("/")[-3].removeprefix("through-")) for marker in markers
        }

    def _segment(self, n_batches: int) -> Table:
        return Table(self.spark, f"{self.path}/through-{n_batches}")

    def _rows_of(self, segments: list[int]) -> DataFrame:
        segment_dfs = (
            self.spark.read.schema(self.schema).parquet(self._segment(end).current())
            for end in segments
        )
        return union_all(
            records_to_dataframe(self.spark, [], self.schema), *segment_dfs
        )


def _active_segments(n_batches: int) -> list[int]:
    """Return the segments covering the first ``n_batches`` batches, each identified by its exclusive end batch ID."""
    segment_ends, span = [], 1
    while n_batches:
        while n_batches % (span * FAN_IN) == 0:
            span *= FAN_IN
        segment_ends.append(n_batches)
        n_batches -= span
    return segment_ends
