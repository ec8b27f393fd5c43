"""Spline basis expansion for DataFrame columns.

Knots are fitted per group and stored in a table. Only that table passes through Python, to solve one small linear
system per group; the data rows are expanded with native column expressions.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    pandas_udf,
    size,
    sort_array,
    when,
)

from tidewatt.conventions import SERIES
from tidewatt.models.splines import curvatures
from tidewatt.operators.order_statistics import value_counts, values_at, values_in_array
from tidewatt.operators.panel import series_window


def learn_knots(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_knots: int,
    min_distinct: int = 0,
    cyclic: bool = False,
) -> DataFrame:
    """Fit ``n_knots`` knots per group, at evenly spaced positions in its sorted distinct values.

    Returns ``<column>_knots`` and ``<column>_curvatures``, the basis' second derivatives at the knots. Groups with
    fewer distinct values than ``n_knots`` or ``min_distinct`` are omitted.
    """

    def knot_positions(n: Column) -> list[Column]:
        return [(n - 1) * step / (n_knots - 1) for step in range(n_knots)]

    @pandas_udf("array<double>")
    def flat_curvatures(knots: pd.Series) -> pd.Series:
        return knots.map(lambda group_knots: curvatures(group_knots, cyclic).ravel())

    if SERIES in by:
        # Adding 0.0 casts every value to double and normalizes -0.0 to 0.0.
        sorted_values = df.groupBy(*by).agg(
            sort_array(collect_set(col(column) + 0.0)).alias("ordered")
        )
        knots_df = sorted_values.withColumns(
            {
                "n_values": size("ordered"),
                "picked": values_in_array(col("ordered"), knot_positions),
            }
        )
    else:
        knots_df = values_at(
            value_counts(df, by, column).withColumn("copies", lit(1)),
            by,
            knot_positions,
        )
    return knots_df.where(col("n_values") >= max(n_knots, min_distinct)).select(
        *by,
        col("picked").alias(f"{column}_knots"),
        flat_curvatures("picked").alias(f"{column}_curvatures"),
    )


def expand_basis(
    df: DataFrame, column: str, names: Sequence[str], cyclic: bool = False
) -> DataFrame:
    """Add one column per basis function. ``df`` must already be joined to the output of :func:`learn_knots`.

    Values match :func:`tidewatt.models.splines.evaluate_basis`, and are null where the input or the knots are null.
    """
    knots = f"{column}_knots"
    curvatures_col = f"{column}_curvatures"
    n_basis = len(names)
    last_idx = n_basis if cyclic else n_basis - 1
    x = (
        f"{knots}[0] + pmod({column} - {knots}[0], {knots}[{last_idx}] - {knots}[0])"
        if cyclic
        else column
    )
    when_clauses = " ".join(
        f"WHEN _x < get({knots}, {end}) THEN {end - 1}" for end in range(1, last_idx)
    )
    with_intervals = (
        df.withColumn("_x", expr(x))
        .withColumn("_at", expr(f"CASE {when_clauses} ELSE {last_idx - 1} END"))
        .withColumn("_gap", expr(f"get({knots}, _at + 1) - get({knots}, _at)"))
        .withColumn("_after", expr(f"(_x - get({knots}, _at)) / _gap"))
        .withColumns(
            {
                "_before": 1 - col("_after"),
                "_next": (col("_at") + 1) % n_basis,
                "_bends": F.slice(
                    curvatures_col, col("_at") * n_basis + 1, 2 * n_basis
                ),
                "_left": _curvature_weight(1 - col("_after")),
                "_right": _curvature_weight(col("_after")),
            }
        )
    )
    basis_exprs = [
        f"if(_at = {j}, _before, if(_next = {j}, _after, 0D))"
        f" + _left * get(_bends, {j}) + _right * get(_bends, {n_basis + j}) AS {name}"
        for j, name in enumerate(names)
    ]
    return with_intervals.selectExpr(
        *(name for name in df.columns if name not in (knots, curvatures_col)),
        *basis_exprs,
    )


def center_basis(names: Sequence[str], training: Column) -> dict[str, Column]:
    """Center basis columns on their per-series training means, so that their products contain no main effect."""
    return {
        name: col(name) - avg(when(training, col(name))).over(series_window())
        for name in names
    }


def tensor_product(
    left_basis: Sequence[str], right_basis: Sequence[str], prefix: str
) -> list[Column]:
    """Return the tensor product of two bases as columns ``<prefix>_<i>_<j>``, with 1-based indices."""
    return [
        expr(f"{left} * {right} AS {prefix}_{i}_{j}")
        for i, left in enumerate(left_basis, 1)
        for j, right in enumerate(right_basis, 1)
    ]


def _curvature_weight(fraction: Column) -> Column:
    """Return the weight of a knot's curvature. The cubic term is dropped past the end knots to extrapolate linearly."""
    clipped = greatest(fraction, lit(0.0))
    return (clipped * clipped * clipped - fraction) * col("_gap") * col("_gap") / 6
