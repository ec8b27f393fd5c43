"""Term definitions for additive models. A model is specified as a tuple of terms."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewatt.conventions import DATE
from tidewatt.models.splines import (
    evaluate_basis,
    place_knots,
    roughness_penalty,
    row_products,
)

Knots = Sequence[np.ndarray]
Rows = pd.DataFrame | pa.Table
_EPOCH = date(1970, 1, 1).toordinal()


def numbers(data: Rows, column: str) -> np.ndarray:
    """Return a column as a float array, converting dates to days since the Unix epoch."""
    if isinstance(data, pa.Table):
        return np.asarray(
            data[column].cast(pa.int32()) if column == DATE else data[column], float
        )
    if column != DATE:
        return data[column].to_numpy(float)
    return (
        np.fromiter(map(date.toordinal, data[column].tolist()), float, len(data))
        - _EPOCH
    )


@dataclass(frozen=True)
class Margin:
    """Marginal basis for one column: a spline with ``size`` knots, or a one-hot encoding of the observed levels."""

    column: str
    kind: Literal["cubic", "cyclic", "levels"]
    size: int = 0

    def learn_knots(self, pdf: pd.DataFrame) -> np.ndarray:
        """Return the spline knots, or the distinct levels of a categorical column."""
        return place_knots(
            numbers(pdf, self.column), len(pdf) if self.kind == "levels" else self.size
        )

    def evaluate(self, data: Rows, knots: np.ndarray) -> np.ndarray:
        """Evaluate the basis. Each row sums to 1, except that nulls and unseen levels produce all zeros."""
        x = numbers(data, self.column)
        if self.kind == "levels" and len(knots):
            return (x[:, None] == knots).astype(float)
        if not self._is_spline(knots):
            return np.isfinite(x)[:, None].astype(float)
        basis = evaluate_basis(x, knots, self.kind == "cyclic")
        return basis if np.isfinite(basis).all() else np.nan_to_num(basis)

    def modes(
        self, basis: np.ndarray, knots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the constant mode followed by zero-mean modes that diagonalise the penalty, and their eigenvalues."""
        size = basis.shape[1]
        centred = np.linalg.qr(basis.sum(axis=0)[:, None], mode="complete").Q[:, 1:]
        eigvals = np.zeros(size - 1)
        if self._is_spline(knots):
            eigvals, eigvecs = np.linalg.eigh(
                centred.T @ roughness_penalty(knots, self.kind == "cyclic") @ centred
            )
            centred = centred @ eigvecs
            if self.kind == "cubic":
                eigvals[0] = 0
        return np.column_stack([np.full(size, size**-0.5), centred]), np.concatenate(
            [[0.0], np.maximum(eigvals, 0)]
        )

    def _is_spline(self, knots: np.ndarray) -> bool:
        return self.kind != "levels" and len(knots) > (
            2 if self.kind == "cyclic" else 1
        )


@dataclass(frozen=True)
class Term:
    """A function of one or more columns, spanned by the tensor product of their marginal bases."""

    name: str
    margins: tuple[Margin, ...]
    penalized: bool = True
    interaction_only: bool = False

    def learn_knots(self, pdf: pd.DataFrame) -> list[np.ndarray]:
        """Return the knots for each margin."""
        return [margin.learn_knots(pdf) for margin in self.margins]

    def evaluate(self, data: Rows, knots: Knots) -> np.ndarray:
        """Evaluate the tensor-product basis that the stored coefficients apply to."""
        return reduce(row_products, self._evaluate_margins(data, knots))

    def design(
        self, pdf: pd.DataFrame, knots: Knots
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the centred design matrix, the transform that derives it from the stored basis, and its penalties.

        Each penalty is diagonal in this parameterisation and is returned as one row. There is a roughness penalty per
        spline margin, plus a null space penalty so that an uninformative term can shrink to zero (Marra and Wood,
        2011). A by-factor smooth has a separate set of penalties for each level.
        """
        bases = self._evaluate_margins(pdf, knots)
        modes = [
            margin.modes(*args)
            for margin, *args in zip(self.margins, bases, knots, strict=True)
        ]
        sizes = [len(roughness) for _, roughness in modes]
        mode_idx = np.indices(sizes).reshape(len(sizes), -1)

        group_masks = np.ones((1, mode_idx.shape[1]), bool)
        col_mask = (
            (mode_idx > 0).all(axis=0)
            if self.interaction_only
            else (mode_idx > 0).any(axis=0)
        )
        if self.penalized and self.margins[0].kind == "levels":
            modes[0] = np.eye(sizes[0]), np.zeros(sizes[0])
            group_masks = mode_idx[0] == np.arange(sizes[0])[:, None]
            col_mask = (mode_idx[1:] > 0).any(axis=0)

        tensor_basis = reduce(row_products, bases)
        transform = reduce(np.kron, [vectors for vectors, _ in modes])[:, col_mask]
        transform = transform - tensor_basis.sum(axis=0) @ transform / max(
            tensor_basis.sum(), 1
        )

        roughness = np.array(
            [eigvals[idx] for (_, eigvals), idx in zip(modes, mode_idx, strict=True)]
        )
        base_penalties = (
            np.vstack([roughness, roughness.sum(axis=0) == 0]) * self.penalized
        )
        penalties = (group_masks[:, None, :] * base_penalties).reshape(
            -1, len(col_mask)
        )[:, col_mask]
        return tensor_basis @ transform, transform, penalties[penalties.any(axis=1)]

    def _evaluate_margins(self, data: Rows, knots: Knots) -> list[np.ndarray]:
        return [
            margin.evaluate(data, np.asarray(k, float))
            for margin, k in zip(self.margins, knots, strict=True)
        ]


def linear(column: str) -> Term:
    """Create an unpenalised linear term."""
    return Term(column, (Margin(column, "cubic", 2),), penalized=False)


def factor(column: str) -> Term:
    """Create a categorical term with one offset per level."""
    return Term(column, (Margin(column, "levels"),), penalized=False)


def smooth(column: str, n_knots: int = 10, name: str | None = None) -> Term:
    """Create a penalised natural cubic spline term."""
    return Term(name or column, (Margin(column, "cubic", n_knots),))


def cyclic(column: str, n_knots: int) -> Term:
    """Create a penalised periodic spline term."""
    return Term(column, (Margin(column, "cyclic", n_knots),))


def smooth_by(name: str, column: str, by: str, n_knots: int = 10) -> Term:
    """Create a term with one penalised spline per level of ``by``, each with its own smoothing parameters."""
    return Term(name, (Margin(by, "levels"), Margin(column, "cubic", n_knots)))


def tensor(name: str, knot_counts: dict[str, int]) -> Term:
    """Create a tensor-product smooth over several columns."""
    return Term(
        name,
        tuple(
            Margin(column, "cubic", n_knots) for column, n_knots in knot_counts.items()
        ),
    )


def interaction(name: str, knot_counts: dict[str, int]) -> Term:
    """Create a tensor-product smooth without main effects, for use alongside separate terms for those columns."""
    return Term(name, tensor(name, knot_counts).margins, interaction_only=True)


def input_columns(terms: Sequence[Term]) -> list[str]:
    """Return the distinct input columns of the terms, excluding the date."""
    return list(
        dict.fromkeys(
            margin.column
            for term in terms
            for margin in term.margins
            if margin.column != DATE
        )
    )
