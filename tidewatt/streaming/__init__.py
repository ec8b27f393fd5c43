"""Structured Streaming jobs.

Each module builds a stream writer that checkpoints to the job's output folder. The job processes all available input
and returns the result so far. A rerun with the same ``output_dir`` processes only new files. To run indefinitely,
start the writer yourself with a different trigger.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.conventions import DATE, SERIES
from tidewatt.sources.batch_log import BatchLog

log = logging.getLogger(__name__)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def quarantine(table: BatchLog, batch_id: int, invalid_df: DataFrame) -> None:
    """Append a batch's invalid rows to the quarantine table and log a warning if there are any."""
    table.append(batch_id, invalid_df)
    if n_rows := invalid_df.count():
        log.warning("batch %d: %d rows went to %s", batch_id, n_rows, table.path)


def cluster_by_date(panel: DataFrame) -> DataFrame:
    """Sort a panel by date and series so that, once saved, :func:`batch_date_filter` can skip unrelated row groups."""
    return panel.sort(DATE, SERIES)


def batch_date_filter(batch: DataFrame) -> Column:
    """Build a predicate matching the dates in a batch. The calendar bounds the number of dates collected."""
    return col(DATE).isin([day for [day] in batch.select(DATE).distinct().collect()])
