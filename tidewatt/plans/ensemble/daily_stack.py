"""Update the stacked submission incrementally, using saved models and the last year of rows stored per series."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofyear, lit, year

from tidewatt.conventions import DATE, DAY_KEY, SERIES, TARGET
from tidewatt.functions.metrics import sample_sd
from tidewatt.models import stack
from tidewatt.models.additive import ADAPTIVE_MODEL
from tidewatt.models.network import Network, NetworkSettings, network_from_table
from tidewatt.models.reweighting import frozen_weights, reweighted_forecasts
from tidewatt.models.sequence import (
    ENCODER_WEATHER,
    SEQUENCE_TRAINING,
    fit_sequence_model,
)
from tidewatt.operators.alignment import drop_warmup
from tidewatt.operators.columns import union_all
from tidewatt.operators.panel import join_days, time_index, series_window
from tidewatt.operators.sequences import MAX_ENCODER_ROWS
from tidewatt.plans.ensemble.stacking import (
    design_of_days,
    fit_stack,
    with_stack_inputs,
)
from tidewatt.plans.features.designs import scale_target_with
from tidewatt.plans.features.treated import treated_fingerprint
from tidewatt.plans.forecasts import arrivals
from tidewatt.plans.forecasts.adaptive import fit_adaptive
from tidewatt.plans.forecasts.arrivals import MONTH, RECENT_DAYS
from tidewatt.plans.forecasts.publishing import save_target_scaling
from tidewatt.plans.forecasts.quantiles import (
    ROLES,
    first_step_forecasts,
    scaled_samples,
)
from tidewatt.session import run_concurrently
from tidewatt.sources.csv_files import write_submission
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.tables import PartitionedTable
from tidewatt.sources.workspace import Scratch, Workspace, cached

FORECAST_TABLE = "daily_stacked_forecasts"

# Each day is forecast on arrival, before the next day's weather is available.
_ROLES = replace(ROLES, sees_next_day=False)
_FORECAST_FIELDS = f"{SERIES} bigint, {DATE} date, line_no int, q0 double, additive double, {TARGET} double, {MONTH} date"


def daily_stacked_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
    sequence: NetworkSettings = SEQUENCE_TRAINING,
    settings: NetworkSettings = stack.STACK_TRAINING,
) -> DataFrame:
    """Forecast the future days with the saved ensemble, in batches of consecutive dates, and write the submission.

    Trains the models first unless the output directory already has them for this history and these settings. Returns
    all stored forecasts, which are also exported to ``stacked_submission_csv``.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    fingerprint = arrivals.history_basis(inputs, sequence, settings)
    if not arrivals.is_trained(workspace, fingerprint):
        train_daily_stack(inputs, workspace, sequence, settings, fingerprint)
    for batch_df in arrivals.in_batches(inputs.raw("demand_future"), n_batches):
        stack_days(batch_df, inputs.raw("policy_indices"), workspace)
    write_submission(
        load_stored_forecasts(workspace), workspace.files("stacked_submission_csv")
    )
    return load_stored_forecasts(workspace)


def load_stored_forecasts(workspace: Workspace) -> DataFrame:
    """Load every processed day with its ``line_no``, its two base forecasts and the stacked ``net_demand``."""
    return _forecasts(workspace).read().drop(MONTH)


def train_daily_stack(
    inputs: Inputs,
    workspace: Workspace,
    sequence: NetworkSettings = SEQUENCE_TRAINING,
    settings: NetworkSettings = stack.STACK_TRAINING,
    fingerprint: str | None = None,
) -> None:
    """Fit and save the sequence and reweighted additive models, then the stacking model, using only the history.

    In addition to the model tables, saves ``term_weights``, ``stack_ranges``, each series' last 366 rows as
    ``recent_days``, and finally ``calendar_ranges``.
    """
    treated_df = arrivals.treat_history(inputs, workspace)

    def fit_predict_lowest_quantile(scratch: Scratch) -> DataFrame:
        scaled_df = scale_target_with(
            treated_df, save_target_scaling(workspace, "sequence", treated_df)
        )
        with cached(scaled_samples(scaled_df, _ROLES)) as samples:
            model_fingerprint = fingerprint or treated_fingerprint(workspace, sequence)
            network = fit_sequence_model(
                samples,
                workspace.table("sequence_network"),
                model_fingerprint,
                sequence,
            )
            return scratch.store(
                first_step_forecasts(network, samples).select(*DAY_KEY, "q0")
            )

    def fit_predict_additive(scratch: Scratch) -> DataFrame:
        design_df, models = fit_adaptive(treated_df, workspace)
        workspace.save(
            "term_weights", frozen_weights(design_df, models, ADAPTIVE_MODEL)
        )
        reweighted_df = reweighted_forecasts(design_df, models, ADAPTIVE_MODEL)
        return scratch.store(
            reweighted_df.select(*DAY_KEY, col("forecast").alias("additive"))
        )

    with Scratch(inputs.spark) as scratch:
        base_forecasts = run_concurrently(
            inputs.spark,
            lambda: fit_predict_lowest_quantile(scratch),
            lambda: fit_predict_additive(scratch),
        )
        history_df = treated_df.select(
            *DAY_KEY,
            TARGET,
            year(DATE).alias("cal_year"),
            lit(False).alias("is_future"),
        )
        fit_stack(
            design_of_days(history_df, join_days(*base_forecasts)), workspace, settings
        )
    workspace.save("stack_ranges", _fit_stack_scaling(treated_df))
    workspace.save(
        RECENT_DAYS, _last_year(treated_df.withColumn("time_idx", time_index()))
    )
    arrivals.finish_training(treated_df, workspace, fingerprint)


def stack_days(
    batch_df: DataFrame, policy_indices: DataFrame, workspace: Workspace
) -> None:
    """Preprocess a raw batch, forecast it with the saved ensemble, and upsert into ``daily_stacked_forecasts``.

    Does not fit any model or read the history. Forecasts are saved before ``recent_days`` is updated, so an
    interrupted batch is reprocessed on retry. Replaying days that were already processed is a no-op.
    """
    recent_df = workspace.table(RECENT_DAYS).read()
    with Scratch(workspace.spark) as scratch:
        treated_df = scratch.store(
            arrivals.treat_new_days(batch_df, policy_indices, recent_df, workspace)
        )
        if treated_df.isEmpty():
            return
        combined_df = union_all(recent_df, treated_df.withColumn("is_new", lit(True)))
        samples = scaled_samples(
            scale_target_with(combined_df, workspace.table("sequence_scaling").read()),
            _ROLES,
            ["is_new"],
        )
        quantile_df = first_step_forecasts(
            _network(workspace, "sequence"), samples.filter("is_new")
        ).select(*DAY_KEY, "q0")
        additive_df = arrivals.additive_forecasts(
            treated_df, workspace
        ).withColumnRenamed("forecast", "additive")

        with_ranges_df = treated_df.select(*DAY_KEY, "line_no", "year_scaled").join(
            workspace.table("stack_ranges").read(), SERIES
        )
        calendar_df = with_ranges_df.withColumn(
            "dayofyear_scaled",
            arrivals.within_range(dayofyear(DATE), "dayofyear_range"),
        )
        design_df = with_stack_inputs(
            join_days(drop_warmup(calendar_df), quantile_df, additive_df)
        )
        stacked_df = stack.forecast(
            _network(workspace, "stack"), design_df, "line_no", "q0", "additive"
        )
        arrivals.upsert(
            _forecasts(workspace),
            stacked_df.withColumnRenamed("forecast", TARGET),
            DAY_KEY,
            scratch,
        )
        workspace.save(RECENT_DAYS, _last_year(combined_df))


def _fit_stack_scaling(history_df: DataFrame) -> DataFrame:
    """Compute each series' first day and the post-warm-up statistics used to scale the stacking model's inputs."""
    post_warmup_df = drop_warmup(
        history_df.select(
            *DAY_KEY, TARGET, F.min(DATE).over(series_window()).alias("first_day")
        )
    )
    return post_warmup_df.groupBy(SERIES, "first_day").agg(
        arrivals.value_range(dayofyear(DATE)).alias("dayofyear_range"),
        avg(TARGET).alias("center"),
        sample_sd(TARGET).alias("spread"),
    )


def _last_year(df: DataFrame) -> DataFrame:
    return arrivals.last_rows(df, MAX_ENCODER_ROWS, ENCODER_WEATHER)


def _network(workspace: Workspace, name: str) -> Network:
    return network_from_table(workspace.table(f"{name}_network").read())


def _forecasts(workspace: Workspace) -> PartitionedTable:
    return workspace.partitioned(FORECAST_TABLE, MONTH, _FORECAST_FIELDS)
