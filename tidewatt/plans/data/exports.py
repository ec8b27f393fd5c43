"""Export results as CSV for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tidewatt.conventions import SERIES, TARGET
from tidewatt.operators.alignment import fill_template
from tidewatt.operators.panel import sort_by_time, with_daily_value
from tidewatt.plans.delivered import load_delivered_forecasts
from tidewatt.plans.features.treated import get_or_build_treated_table
from tidewatt.sources.csv_files import write_csv, write_submission
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace


def submission_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill the submission template with the delivered additive forecasts, and return it as read back from CSV.

    Writes ``submission_csv`` and the ``submission_gaps`` report.
    """
    inputs = Inputs(spark, input_dir)
    return export_submission(
        inputs,
        Workspace(spark, output_dir),
        load_delivered_forecasts(inputs, "additive"),
        "additive",
    )


def fitted_table_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history to ``fitted_csv`` with the additive forecast in place of the target, and read it back."""
    inputs = Inputs(spark, input_dir)
    return export_fitted(
        inputs.history(),
        Workspace(spark, output_dir),
        load_delivered_forecasts(inputs, "additive"),
        "additive",
    )


def treated_table_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gzip: bool = True,
) -> DataFrame:
    """Write the treated features to ``treated_csv`` for external models, and read them back.

    Each series is written to a single file in date order, because those tools use row position as the time index. The
    z-scores make plain text six times the size of the table, so the files are compressed unless ``gzip`` is false.
    """
    workspace = Workspace(spark, output_dir)
    sorted_df = sort_by_time(
        get_or_build_treated_table(Inputs(spark, input_dir), workspace), stored=True
    )
    return write_csv(sorted_df, workspace.files("treated_csv"), gzip)


def export_submission(
    inputs: Inputs,
    workspace: Workspace,
    forecasts: DataFrame,
    column: str,
    name: str = "submission",
) -> DataFrame:
    """Write every template line with its forecast to ``<name>_csv``, and unfilled line counts to ``<name>_gaps``."""
    lines = fill_template(
        inputs.raw("submission_template"), inputs.future("line_no"), forecasts, column
    )
    submission = write_submission(lines, workspace.files(f"{name}_csv"))
    counts = [count("*").alias("n_lines"), count_if(isnull(TARGET)).alias("n_unfilled")]
    workspace.save(f"{name}_gaps", submission.groupBy(SERIES).agg(*counts))
    return submission


def export_fitted(
    history: DataFrame,
    workspace: Workspace,
    forecasts: DataFrame,
    column: str,
    name: str = "fitted",
    gzip: bool = False,
) -> DataFrame:
    """Write a panel to ``<name>_csv`` with its target replaced by the forecast, or by null where there is none."""
    fitted = with_daily_value(
        history.drop(TARGET), forecasts.withColumn(TARGET, col(column)), TARGET
    )
    return write_csv(
        fitted.select(*history.columns), workspace.files(f"{name}_csv"), gzip
    )
