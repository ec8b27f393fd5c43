"""Maintain the latest reading for each day and live accuracy metrics for the published forecasts.

Arbitrarily late messages are accepted, so there is no watermark, and a persisted log replaces streaming state. Each
batch appends only its own readings to the log. They are merged with min and max aggregates, so order does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, trunc
from pyspark.sql.streaming import DataStreamWriter

from tidewatt.conventions import AREA, DATE, DAY_KEY, TARGET
from tidewatt.functions.calendar import in_history
from tidewatt.functions.metrics import pinball_loss, residual
from tidewatt.operators.columns import unpivot_models, union_all
from tidewatt.operators.panel import join_days
from tidewatt.operators.readings import MESSAGE_ORDER, is_valid_reading, latest_by
from tidewatt.plans.delivered import load_delivered_forecasts
from tidewatt.sources.batch_log import BatchLog
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.schemas import TABLE_SCHEMAS, MEASURES, to_ddl, columns_of_type
from tidewatt.sources.workspace import Workspace, cached
from tidewatt.streaming import (
    cluster_by_date,
    run_available_now,
    batch_date_filter,
    quarantine,
)

MONITORED_MODELS = {"additive": "additive", "boosted": "boosted", "quantile": "q0"}
FEED_SCHEMA = to_ddl(TABLE_SCHEMAS["demand_feed"].columns)

_MODELS = list(MONITORED_MODELS.values())
_SCORE_KEY = {AREA: "bigint", "month_start": "date", "model_name": "string"}
# Sum errors as decimals so that retracting a revised reading leaves no floating-point residue.
_DECIMAL_TYPE = "decimal(38, 18)"
_SUM_COLUMNS = {"n_days": "bigint"} | columns_of_type(
    ["losses", "squares", "errors"], _DECIMAL_TYPE
)


def stream_daily_actuals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``daily_actuals``, keeping each day's latest message, first arrival time and revision flag.

    Invalid messages are written to ``feed_quarantine``.
    """
    workspace = Workspace(spark, output_dir)
    run_available_now(
        build_actuals_writer(Inputs(spark, input_dir).stream("demand_feed"), workspace)
    )
    actuals = daily_actuals(workspace).read()
    return actuals.select(
        *DAY_KEY,
        "message_id",
        "received_at",
        "first_received_at",
        "is_revised",
        *MEASURES,
    )


def build_actuals_writer(feed: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Build a writer that appends each batch's valid readings to the actuals and quarantines invalid messages."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine(
                workspace.log("feed_quarantine", FEED_SCHEMA),
                batch_id,
                batch.filter(~is_valid_reading()),
            )
            revision_columns = {
                "first_received_at": col("received_at"),
                "is_revised": lit(False),
            }
            daily_actuals(workspace).append(
                batch_id, batch.filter(is_valid_reading()).withColumns(revision_columns)
            )

    checkpoint = workspace.path("daily_actuals_checkpoint")
    return feed.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def daily_actuals(workspace: Workspace) -> BatchLog:
    """Return the log that resolves to the latest reading for each series and day."""
    aggregates = {
        "first_received_at": F.min("first_received_at"),
        "is_revised": F.max("is_revised") | (F.min("message_id") < F.max("message_id")),
    }
    schema = f"{FEED_SCHEMA}, first_received_at timestamp_ntz, is_revised boolean"
    return workspace.log(
        "daily_actuals",
        schema,
        lambda df: latest_by(df, DAY_KEY, MESSAGE_ORDER, **aggregates),
    )


def stream_forecast_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``live_scores`` with each model's accuracy by grid area and month as readings arrive or are revised."""
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    run_available_now(
        build_scores_writer(inputs.stream("demand_feed"), inputs, workspace)
    )
    return live_scores(workspace)


def build_scores_writer(
    feed: DataFrame, inputs: Inputs, workspace: Workspace
) -> DataStreamWriter:
    """Build a writer that scores each batch against the forecasts published so far and retracts superseded readings."""
    forecasts = [
        load_delivered_forecasts(inputs, family).filter(~in_history())
        for family in MONITORED_MODELS
    ]
    days = join_days(inputs.future(AREA), *forecasts, how="left").select(
        *DAY_KEY, AREA, *_MODELS
    )
    fingerprint = inputs.fingerprint(
        "demand_future", *(f"preds_{family}" for family in MONITORED_MODELS)
    )
    published = workspace.read_or_build(
        "monitored_forecasts", fingerprint, lambda: cluster_by_date(days)
    )
    schema = f"{days.schema.toDDL()}, received_at timestamp_ntz, message_id bigint, batch_no int, {TARGET} double"
    scored = workspace.log(
        "scored_days",
        schema,
        lambda df: latest_by(df, DAY_KEY, [*MESSAGE_ORDER, "batch_no"]),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            latest_by(batch.filter(is_valid_reading()), DAY_KEY, MESSAGE_ORDER)
        ) as readings:
            date_filter = batch_date_filter(readings)
            previous = scored.resolve(
                scored.before(batch_id)
                .filter(date_filter)
                .join(readings, DAY_KEY, "left_semi")
            )
            incoming = join_days(readings, published.filter(date_filter)).withColumn(
                "batch_no", lit(batch_id)
            )
            current = scored.resolve(
                union_all(previous, incoming.select(*previous.columns))
            )
            _get_error_sums_log(workspace).append(
                batch_id,
                union_all(
                    _compute_error_contributions(current, 1),
                    _compute_error_contributions(previous, -1),
                ),
            )
            scored.append(batch_id, incoming)

    return feed.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", workspace.path("live_scores_checkpoint")
    )


def live_scores(workspace: Workspace) -> DataFrame:
    """Return pinball loss, RMSE and bias as of the latest batch."""
    mean_loss, mse, bias = (
        col(name).cast("double") / col("n_days")
        for name in ("losses", "squares", "errors")
    )
    scores = mean_loss.alias("pinball"), sqrt(mse).alias("rmse"), bias.alias("bias")
    return (
        _get_error_sums_log(workspace)
        .read()
        .filter("n_days > 0")
        .select(*_SCORE_KEY, "n_days", *scores)
    )


def _get_error_sums_log(workspace: Workspace) -> BatchLog:
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return workspace.log(
        "live_scores",
        to_ddl(_SCORE_KEY | _SUM_COLUMNS),
        lambda df: df.groupBy(*_SCORE_KEY).agg(*sums),
    )


def _compute_error_contributions(days: DataFrame, sign: int) -> DataFrame:
    """Compute each model's daily contribution to the error sums. A negative ``sign`` retracts the contribution."""
    error = residual(TARGET, "forecast")
    terms = {
        "n_days": lit(1),
        "losses": pinball_loss(error),
        "squares": error * error,
        "errors": error,
    }
    signed_terms = {
        name: (sign * term).cast(_SUM_COLUMNS[name]) for name, term in terms.items()
    }
    forecasts = unpivot_models(days, [AREA, DATE, TARGET], _MODELS).filter(
        error.isNotNull()
    )
    return forecasts.withColumns(signed_terms | {"month_start": trunc(DATE, "month")})
