"""Ingest plain CSV files instead of an existing input directory. Run as a module with the four paths as arguments."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tidewatt.conventions import AREA, SERIES
from tidewatt.operators.columns import union_all
from tidewatt.plans.features.treated import RAW_TABLES, prepare_features
from tidewatt.session import build_session
from tidewatt.sources.deliveries import parse_csv_files
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import TABLE_SCHEMAS
from tidewatt.sources.workspace import Scratch, Workspace

# Default IDs for files without ID columns.
SINGLE_SERIES = {SERIES: "1", AREA: "1"}


def prepare_csv_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    policy_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the treated feature table from train, test and policy index CSV files.

    Each path is a file or a directory of files, each with a header. Files without ID columns are treated as a single
    series. Invalid lines are written to ``csv_quarantine``. Valid lines are written to a new version of ``inputs``,
    which other jobs use as their input directory, and from which :func:`prepare_features` builds and saves its tables.
    """
    workspace = Workspace(spark, output_dir)
    versions = workspace.files("inputs")
    inputs = Inputs(spark, versions.next_folder())
    invalid_dfs = []
    with Scratch(spark) as scratch:
        for table, path in zip(
            RAW_TABLES, (train_path, test_path, policy_path), strict=True
        ):
            columns = TABLE_SCHEMAS[table].columns
            lines = scratch.store(
                parse_csv_files(path, columns, SINGLE_SERIES, scratch)
            )
            lines.filter(isnull("reason")).select(*columns).write.parquet(
                inputs.path(table)
            )
            invalid_dfs.append(
                lines.filter(isnotnull("reason")).select("file", "line_text", "reason")
            )
        workspace.save("csv_quarantine", union_all(*invalid_dfs))
    versions.mark(inputs.folder)
    return prepare_features(spark, inputs.folder, workspace.folder)


def main(argv: list[str] | None = None) -> None:
    """Run :func:`prepare_csv_files` and print the path of the resulting input directory."""
    parser = argparse.ArgumentParser(
        description=prepare_csv_files.__doc__.splitlines()[0]
    )
    for name in ("train_path", "test_path", "policy_path", "output_dir"):
        parser.add_argument(name)
    args = parser.parse_args(argv)
    spark = build_session()
    prepare_csv_files(spark, **vars(args))
    print(Workspace(spark, args.output_dir).files("inputs").current())


if __name__ == "__main__":
    main()
