"""Spline basis expansions as DataFrames. Knots and means are computed from history days only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, unix_date

from tidewatt.conventions import DATE, DAY_KEY, SERIES
from tidewatt.operators.bases import (
    center_basis,
    expand_basis,
    learn_knots,
    tensor_product,
)
from tidewatt.sources.inputs import Inputs
from tidewatt.sources.workspace import Workspace


def spline_basis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand daily temperature into ten natural cubic spline basis functions. Saves ``temperature_knots``."""
    inputs = Inputs(spark, input_dir)
    basis_names = _numbered_names("b", 10)
    learned_knots = learn_knots(
        inputs.raw("demand_history"), [SERIES], "temp_k", len(basis_names)
    )
    knots = Workspace(spark, output_dir).save("temperature_knots", learned_knots)
    return expand_basis(
        inputs.days("temp_k").join(knots, SERIES), "temp_k", basis_names
    ).select(*DAY_KEY, *basis_names)


def cyclic_spline_basis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand the time of year into a 30-knot cyclic spline basis that is smooth across the year boundary.

    Series whose history does not cover a full year are excluded.
    """
    inputs = Inputs(spark, input_dir)
    basis_names = _numbered_names("b", 29)
    knots = learn_knots(
        inputs.raw("demand_history"),
        [SERIES],
        "toy",
        len(basis_names) + 1,
        min_distinct=365,
        cyclic=True,
    )
    return expand_basis(
        inputs.days("toy").join(knots, SERIES), "toy", basis_names, cyclic=True
    ).select(*DAY_KEY, *basis_names)


def tensor_basis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the ``full`` and centred ``interaction`` tensor products of four date and ten cloud-cover splines."""
    inputs = Inputs(spark, input_dir)
    day_names = _numbered_names("a", 4)
    cloud_names = _numbered_names("b", 10)
    history = (
        inputs.raw("demand_history")
        .filter(isnotnull("nebulosity"))
        .withColumn("day", unix_date(DATE))
    )
    knots = learn_knots(history, [SERIES], "day", len(day_names)).join(
        learn_knots(history, [SERIES], "nebulosity", len(cloud_names)), SERIES
    )
    days = (
        inputs.days(required=["nebulosity"])
        .repartition(SERIES)
        .withColumn("day", unix_date(DATE))
    )
    marginal_bases = expand_basis(
        expand_basis(days.join(knots, SERIES), "day", day_names),
        "nebulosity",
        cloud_names,
    )

    basis_names = [*day_names, *cloud_names]
    centered_columns = [
        column.alias(name)
        for name, column in center_basis(basis_names, ~col("is_future")).items()
    ]
    product_kinds = array(
        struct(lit("full").alias("product_kind"), *basis_names),
        struct(lit("interaction").alias("product_kind"), *centered_columns),
    )
    exploded = marginal_bases.withColumn("kinds", product_kinds).select(
        *DAY_KEY, inline("kinds")
    )
    return exploded.select(
        *DAY_KEY, "product_kind", *tensor_product(day_names, cloud_names, "t")
    )


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, count + 1)]
