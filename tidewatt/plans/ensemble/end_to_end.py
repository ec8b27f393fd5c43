"""Restartable end-to-end pipeline from raw daily data to the submission."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewatt.conventions import DAY_KEY
from tidewatt.models.sequence import SEQUENCE_TRAINING
from tidewatt.models.stack import STACK_TRAINING
from tidewatt.operators.columns import (
    pivot_models,
    unpivot_models,
    drop_incomplete,
    union_all,
)
from tidewatt.plans.delivered import FAMILIES, FORECAST_COLUMNS
from tidewatt.plans.ensemble.stacking import submit, train_stack
from tidewatt.plans.features.treated import (
    RAW_TABLES,
    TREATED_TABLE,
    prepare_features,
    treated_fingerprint,
)
from tidewatt.plans.forecasts.adaptive import run_static_reweighting
from tidewatt.plans.forecasts.boosted import MEAN_BOOSTING, run_boosting
from tidewatt.plans.forecasts.forests import FOREST, run_forest
from tidewatt.plans.forecasts.quantiles import run_sequence_model
from tidewatt.session import map_concurrently
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace

BASE_MODELS: dict[str, Callable[..., DataFrame]] = {
    "forest": run_forest,
    "boosted": run_boosting,
    "quantile": run_sequence_model,
    "additive": run_static_reweighting,
}
SETTINGS = {
    "forest": FOREST,
    "boosted": MEAN_BOOSTING,
    "quantile": SEQUENCE_TRAINING,
    "stack": STACK_TRAINING,
}


def forecast_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: Mapping[str, object] | None = None,
) -> DataFrame:
    """Prepare the features, fit the four base models, stack their forecasts and write the submission.

    Each stage ends by writing one table: ``treated``, ``<family>_forecasts``, ``base_forecasts`` by series, day and
    model, and ``stacked_forecasts``. A rerun with the same ``output_dir`` recomputes only the stages whose table is
    incomplete or was built from different inputs or settings. ``settings`` overrides entries of ``SETTINGS``.
    """
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    resolved_settings = SETTINGS | dict(settings or {})
    if workspace.table(TREATED_TABLE).rests_on(inputs.fingerprint(*RAW_TABLES)):
        inputs.check(*RAW_TABLES)
    else:
        prepare_features(spark, input_dir, workspace.folder, in_buckets=True)

    def get_or_build_forecasts(family: str) -> DataFrame:
        model_args = [resolved_settings[family]] if family in resolved_settings else []
        forecasts = workspace.read_or_build(
            f"{family}_forecasts",
            treated_fingerprint(workspace, *model_args),
            lambda: BASE_MODELS[family](inputs, workspace, *model_args),
        )
        return unpivot_models(
            forecasts.withColumnRenamed("forecast", family), DAY_KEY, FAMILIES[family]
        )

    family_forecasts = map_concurrently(
        spark, get_or_build_forecasts, BASE_MODELS, at_once=len(BASE_MODELS)
    )
    fingerprint = " ".join(
        workspace.table(f"{family}_forecasts").current() for family in BASE_MODELS
    )
    base_forecasts = workspace.read_or_build(
        "base_forecasts", fingerprint, lambda: union_all(*family_forecasts)
    )
    complete_forecasts = drop_incomplete(
        pivot_models(base_forecasts, FORECAST_COLUMNS), FORECAST_COLUMNS
    )
    return workspace.read_or_build(
        "stacked_forecasts",
        f"{fingerprint} {resolved_settings['stack']}",
        lambda: submit(
            *train_stack(
                inputs, workspace, complete_forecasts, resolved_settings["stack"]
            ),
            workspace,
        ),
    )
