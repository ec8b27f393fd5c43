"""Validate delivered files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.conventions import DATE, SERIES
from tidewatt.operators.columns import union_all
from tidewatt.sources.batch_log import BatchLog
from tidewatt.sources.deliveries import (
    filter_invalid_lines,
    parse_daily,
    parse_forecasts,
    reject_unknown,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace, cached
from tidewatt.streaming import run_available_now, quarantine

_AUDIT_SCHEMA = (
    f"file_id bigint, {SERIES} bigint, file_kind string, n_lines bigint, n_good bigint, n_bad bigint, "
    "first_date date, last_date date, verdict string"
)
_QUARANTINE_SCHEMA = (
    f"file_id bigint, {SERIES} bigint, line_no int, line_text string, reason string"
)


def stream_inbox_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one row per delivered file to ``inbox_audit``: valid and invalid line counts, date range and verdict.

    Invalid lines are written to ``inbox_quarantine``.
    """
    workspace = Workspace(spark, output_dir)
    run_available_now(
        build_audit_writer(Inputs(spark, input_dir).stream("inbox_files"), workspace)
    )
    return _get_audit_log(workspace).read()


def build_audit_writer(files: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Build an idempotent writer for audit rows and invalid lines. A replayed batch overwrites its earlier output."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = union_all(
            parse_daily(batch), parse_forecasts(batch), reject_unknown(batch)
        )
        with cached(
            parsed.select("file_id", SERIES, "line_no", "line_text", DATE, "reason")
        ) as lines:
            quarantine(
                workspace.log("inbox_quarantine", _QUARANTINE_SCHEMA),
                batch_id,
                filter_invalid_lines(lines),
            )
            _get_audit_log(workspace).append(batch_id, _audit_files(batch, lines))

    checkpoint = workspace.path("inbox_audit_checkpoint")
    return files.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def _get_audit_log(workspace: Workspace) -> BatchLog:
    return workspace.log("inbox_audit", _AUDIT_SCHEMA)


def _audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    valid_line_date = when(isnull("reason"), col(DATE))
    line_stats = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count(valid_line_date).alias("n_good"),
        count("reason").alias("n_bad"),
        F.min(valid_line_date).alias("first_date"),
        F.max(valid_line_date).alias("last_date"),
    )
    verdict = (
        when(col("n_lines") == 0, "empty")
        .when(col("n_good") == 0, "rejected")
        .when(col("n_bad") == 0, "accepted")
        .otherwise("partial")
    )
    audited = files.select("file_id", SERIES, "file_kind").join(
        line_stats, "file_id", "left"
    )
    return audited.fillna(0, ["n_lines", "n_good", "n_bad"]).withColumn(
        "verdict", verdict
    )
