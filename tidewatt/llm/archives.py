"""Build metadata and plain-text archives from a directory of crawled WARC files."""

from pyspark.sql import DataFrame, SparkSession

from tidewatt.llm.derivatives import build_derivatives
from tidewatt.llm.rows import stepwise
from tidewatt.llm.warc import read_warc, write_warc
from tidewatt.sources.workspace import Workspace

ARCHIVE_COLUMNS = {"metadata": "metadata_record", "text": "conversion_record"}


def derive_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_inflated_bytes: int | None = None
) -> DataFrame:
    """Convert a directory of WARC files into linked metadata and plain-text archives.

    The archives are written to the ``metadata`` and ``text`` directories, which must not already exist.
    ``archive_index`` is saved last and returned. It has one row per source record, with its ``file``, ``record_no``,
    ``status`` and the ids of the derived records. Corrupt records are marked ``malformed``. Each response is parsed
    once, and no shuffle is needed.
    """
    workspace = Workspace(spark, output_dir)
    with stepwise(spark) as scratch:
        derived_df = scratch.store(
            build_derivatives(read_warc(spark, input_dir), max_inflated_bytes)
        )
        for name, column in ARCHIVE_COLUMNS.items():
            write_warc(derived_df, column, workspace.path(name))
        return workspace.save(
            "archive_index", derived_df.drop(*ARCHIVE_COLUMNS.values())
        )
