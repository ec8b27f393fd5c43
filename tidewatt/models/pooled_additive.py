"""Pooled penalised additive models: one per group, such as a grid area, for groups of any size.

Fitting only needs the cross-products of the design matrix and the target. Each task computes partial sums over its
rows, and the penalty is then selected from one small matrix per group. Cross-products are additive, so holding out a
block of days means subtracting it from the total: a single scan covers every fold of a blocked cross-validation.
See Wood, Goude and Shaw (2015), Generalized additive models for large data sets.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    expr,
    sort_array,
)

from tidewatt.conventions import DATE, TARGET
from tidewatt.models import splines
from tidewatt.models.training_rows import as_matrix
from tidewatt.operators.folds import CV_BLOCKS
from tidewatt.operators.groups import join_groups
from tidewatt.operators.partial_sums import SUMS, sum_by
from tidewatt.sources.workspace import Scratch

BLOCK = "block_no"
# Unpenalised columns lie in [0, 1]. They are treated as linearly dependent if X'X / n has an eigenvalue this small.
_RANK_TOLERANCE = 1e-12
_GCV_TOLERANCE = 1e-12


class PooledFit(NamedTuple):
    """Fit result for a penalty weight of ``10 ** log_lambda``."""

    n_train: int
    log_lambda: int
    edf: float
    gcv: float
    coefficients: np.ndarray


@dataclass(frozen=True)
class PooledModel:
    """Model specification: an intercept per ``factor`` level, binary ``flags``, and cubic splines with knot counts.

    ``natural`` splines scale their input's training range to [0, 1] and extrapolate linearly. ``cyclic`` splines have
    period 1. Knots are evenly spaced, and all splines share one penalty on their squared second derivative.
    """

    factor: str
    levels: Sequence[int]
    flags: Sequence[str]
    natural: Mapping[str, int]
    cyclic: Mapping[str, int]
    log_lambdas: Sequence[int]
    min_rows: int

    @property
    def inputs(self) -> list[str]:
        """The required input columns."""
        return [self.factor, *self.flags, *self.natural, *self.cyclic]

    def design(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the design matrix. Rows need their group's ``lows`` and ``highs``. Splines are 0 at the first knot."""
        values = {name: batch[name].to_numpy().astype(float) for name in self.inputs}
        for name, low, high in zip(
            self.natural,
            as_matrix(batch["lows"]).T,
            as_matrix(batch["highs"]).T,
            strict=True,
        ):
            values[name] = (values[name] - low) / (high - low)
        bases = [
            splines.evaluate_basis(values[name], knots, cyclic)[:, 1:]
            for name, knots, cyclic in self._splines()
        ]
        return np.column_stack(
            [
                values[self.factor][:, None] == self.levels,
                *map(values.get, self.flags),
                *bases,
            ]
        )

    def cross_products(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the flattened Gram matrix of the design matrix augmented with the target."""
        augmented = np.column_stack([self.design(batch), batch[TARGET].to_numpy()])
        return (augmented.T @ augmented).ravel()

    def solve(
        self, sums: np.ndarray, log_lambdas: Sequence[int] | None = None
    ) -> PooledFit | None:
        """Return the lowest-GCV fit, breaking ties by the larger penalty, or None if the solution is not unique."""
        penalty, null_space = self._penalty()
        products = sums.reshape(len(penalty) + 1, -1)
        gram = products[:-1, :-1]
        xty = products[:-1, -1]
        n = round(products.diagonal()[: len(self.levels)].sum())
        if (
            np.linalg.eigvalsh(null_space.T @ gram @ null_space)[0]
            <= _RANK_TOLERANCE * n
        ):
            return None
        fits = []
        for log_lambda in sorted(log_lambdas or self.log_lambdas, reverse=True):
            solution = np.linalg.solve(gram + 10.0**log_lambda * penalty, products[:-1])
            beta, edf = solution[:, -1], solution.trace()
            rss = max(products[-1, -1] - beta @ (2 * xty - gram @ beta), 0.0)
            fits.append(
                PooledFit(n, log_lambda, edf, n * rss / max(n - edf, 1e-6) ** 2, beta)
            )
        min_gcv = min(fit.gcv for fit in fits)
        return next(fit for fit in fits if fit.gcv <= min_gcv + _GCV_TOLERANCE)

    def _splines(self) -> Iterator[tuple[str, np.ndarray, bool]]:
        for name, n_knots in (*self.natural.items(), *self.cyclic.items()):
            yield name, np.linspace(0, 1, n_knots), name in self.cyclic

    def _penalty(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the penalty matrix and columns spanning its null space: levels, flags and linear terms."""
        start = len(self.levels) + len(self.flags)
        size = start + sum(
            len(knots) - 1 - cyclic for _, knots, cyclic in self._splines()
        )
        penalty = np.zeros((size, size))
        null_space = list(np.eye(size)[:start])
        for _, knots, cyclic in self._splines():
            cols = slice(start, start := start + len(knots) - 1 - cyclic)
            penalty[cols, cols] = splines.roughness_penalty(knots, cyclic)[1:, 1:]
            if not cyclic:
                null_space.append(knots[1:] @ np.eye(size)[cols])
        return penalty, np.transpose(null_space)


def fit_pooled(
    df: DataFrame, by: str, model: PooledModel, scratch: Scratch
) -> DataFrame:
    """Fit the model and return one row per group with its input ``lows`` and ``highs`` and :class:`PooledFit` fields.

    Every row must have the target and all inputs. Groups with too few rows, a constant input or no unique solution
    are dropped.
    """
    ranges_df = scratch.store(_compute_input_ranges(df, by, model))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        fit = model.solve(np.frombuffer(pdf[SUMS].item()))
        return (
            pd.DataFrame([fit]).assign(**{by: pdf[by].item()})
            if fit
            else pd.DataFrame()
        )

    input_df = join_groups(df.select(by, TARGET, *model.inputs), ranges_df, [by])
    fields = "n_train bigint, log_lambda int, edf double, gcv double, coefficients array<double>"
    sums_df = sum_by(input_df, [by], model.cross_products)
    return (
        sums_df.groupBy(by)
        .applyInPandas(fit_group, f"{df.select(by).schema.toDDL()}, {fields}")
        .join(ranges_df, by)
    )


def predict_pooled(
    df: DataFrame, fits_df: DataFrame, by: Sequence[str], model: PooledModel
) -> DataFrame:
    """Return rows whose group has a stored fit, adding fit statistics and ``prediction``. All inputs are required."""
    param_cols = ["lows", "highs", "coefficients"]

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            predictions = np.einsum(
                "ij,ij->i", model.design(batch), as_matrix(batch["coefficients"])
            )
            yield batch.drop_columns(param_cols).append_column(
                "prediction", pa.array(predictions)
            )

    joined_df = join_groups(df, fits_df, by)
    return joined_df.mapInArrow(
        predict_batches,
        f"{joined_df.drop(*param_cols).schema.toDDL()}, prediction double",
    )


def out_of_block_predictions(
    df: DataFrame,
    by: str,
    model: PooledModel,
    scratch: Scratch,
    n_blocks: int = CV_BLOCKS,
) -> DataFrame:
    """Add each row's ``block_no`` and an out-of-fold ``prediction`` from a fit to the other blocks of its group.

    For a group with n dates, block k starts at date ``1 + floor(k * (n - 1) / n_blocks)``. Input ranges and
    ``log_lambda`` come from the fit to all blocks. A group is dropped under the same conditions as in
    :func:`fit_pooled`, if it has at most ``n_blocks`` dates, or if any fold has no unique solution.
    """
    dates = sort_array(collect_set(DATE)).alias("dates")
    starts = array(
        *(
            expr(f"dates[{block} * (size(dates) - 1) div {n_blocks}]")
            for block in range(1, n_blocks)
        )
    )
    eligible_df = _compute_input_ranges(df, by, model, dates).where(
        F.size("dates") > n_blocks
    )
    ranges_df = scratch.store(
        eligible_df.select(by, "lows", "highs", starts.alias("starts"))
    )
    block = F.size(F.filter("starts", lambda start: start <= col(DATE)))
    blocks_df = join_groups(df, ranges_df, [by]).withColumn(BLOCK, block)

    def fit_folds(pdf: pd.DataFrame) -> pd.DataFrame:
        block_sums = np.array([np.frombuffer(sums) for sums in pdf[SUMS]])
        total = block_sums.sum(axis=0)
        full_fit = model.solve(total)
        fits = [
            full_fit and model.solve(total - sums, [full_fit.log_lambda])
            for sums in block_sums
        ]
        if not all(fits):
            return pd.DataFrame()
        return pdf[[by, BLOCK]].assign(
            log_lambda=full_fit.log_lambda,
            coefficients=[fit.coefficients for fit in fits],
        )

    input_df = blocks_df.select(by, BLOCK, TARGET, *model.inputs, "lows", "highs")
    sums_df = sum_by(input_df, [by, BLOCK], model.cross_products)
    schema = f"{df.select(by).schema.toDDL()}, {BLOCK} int, log_lambda int, coefficients array<double>"
    fits_df = scratch.store(
        sums_df.groupBy(by)
        .applyInPandas(fit_folds, schema)
        .join(ranges_df.drop("starts"), by)
    )
    return predict_pooled(
        blocks_df.select(*df.columns, BLOCK), fits_df, [by, BLOCK], model
    )


def _compute_input_ranges(
    df: DataFrame, by: str, model: PooledModel, *aggs: Column
) -> DataFrame:
    """Compute ``lows`` and ``highs`` of the natural spline inputs for groups with enough rows and no constant input."""
    all_vary = array_min(array(*(F.min(name) < F.max(name) for name in model.inputs)))
    bound_fns = {"lows": F.min, "highs": F.max}
    bounds = [
        array(*map(fn, model.natural)).cast("array<double>").alias(name)
        for name, fn in bound_fns.items()
    ]
    groups_df = df.groupBy(by).agg(
        *bounds, *aggs, (all_vary & (count("*") >= model.min_rows)).alias("qualifies")
    )
    return groups_df.where("qualifies").drop("qualifies")
