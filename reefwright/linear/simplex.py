"""The executor-side step of ``solve``: a two-phase simplex, vectorized over many small problems."""

import numpy as np
import pandas as pd

from reefwright.defaults import INFEASIBLE, OPTIMAL, UNBOUNDED
from reefwright.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SOLUTION_SCHEMA = "status string, x array<double>, ray array<double>"

# Problems are solved in chunks of about this many coefficients, regardless of the input batch size.
CELLS_AT_ONCE = 2**18

# Pivot limit per row and column. Far more than any problem needs, unless rounding errors cause cycling.
PIVOTS_PER_LINE = 1000

_ZERO_TOLERANCE = 1e-9
_CANCELLATION_TOLERANCE = 1e-11

# Indices of a simplex dictionary's last rows and columns, and the label of the phase-one auxiliary variable.
_OBJECTIVE, _INFEASIBILITY = -2, -1
_HELPER_COLUMN, _VALUE = -2, -1
_AUXILIARY_VARIABLE = -1


def maximise(gains: pd.Series, rules: pd.Series, signs: pd.Series) -> pd.DataFrame:
    """Maximise ``gains . x`` subject to the flattened ``<=`` constraints in ``rules``.

    ``signs`` is 1 for a non-negative variable, -1 for a non-positive one and 0 for a free one.
    ``x`` is an optimal point or, if the problem is unbounded, a feasible one with an improving ``ray``.
    """
    widths = gains.map(len).to_numpy() + 1
    heights = 2 ** np.ceil(np.log2(rules.map(len).to_numpy() // widths + 1)).astype(int)
    solutions = []
    for (width, height), group in pd.Series(range(len(gains))).groupby(
        [widths, heights]
    ):
        chunk_size = max(CELLS_AT_ONCE // (width * height), 1)
        for indices in np.split(
            group.to_numpy(), range(chunk_size, len(group), chunk_size)
        ):
            padded = np.zeros((len(indices), height * width))
            for row, flat_constraints in zip(padded, rules.iloc[indices]):
                row[: len(flat_constraints)] = flat_constraints
            status, x, ray = _solve(
                np.stack(gains.iloc[indices]),
                padded.reshape(-1, height, width),
                np.stack(signs.iloc[indices]),
            )
            solutions.append(
                pd.DataFrame(
                    {"status": status, "x": list(x), "ray": list(ray)}, index=indices
                )
            )
    return pd.concat(solutions).sort_index()


def _solve(
    gains: np.ndarray, rules: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve same-shape problems over y >= 0, substituting x = +-y minus a shift shared by all free variables."""
    sign_factor = np.where(signs < 0, -1.0, 1.0)
    is_free = signs == 0
    rules = rules / _scale_factor(rules[:, :, :-1], axis=2)
    scale = _scale_factor(rules[:, :, :-1], axis=1)
    coefs = np.concatenate([rules[:, :, :-1], gains[:, None]], axis=1) / scale
    coefs[:, -1:] /= _scale_factor(coefs[:, -1:], axis=2)
    coefs = np.concatenate(
        [
            coefs * sign_factor[:, None],
            -(coefs * is_free[:, None]).sum(axis=2, keepdims=True),
        ],
        axis=2,
    )

    dictionaries = _SimplexDictionaries(coefs[:, -1], coefs[:, :-1], rules[:, :, -1])
    feasible = dictionaries.make_feasible()
    unbounded_column = dictionaries.improve(np.flatnonzero(feasible), _OBJECTIVE)
    x, ray = (
        (sign_factor * y[:, :-1] - is_free * y[:, -1:]) / scale[:, 0] + 0.0
        for y in dictionaries.point_and_ray(unbounded_column)
    )
    return (
        np.where(
            feasible, np.where(unbounded_column >= 0, UNBOUNDED, OPTIMAL), INFEASIBLE
        ),
        x,
        ray,
    )


def _scale_factor(values: np.ndarray, axis: int) -> np.ndarray:
    """Return a power of two near the largest magnitude along an axis, so that scaling adds no rounding error."""
    return np.ldexp(1.0, np.frexp(np.abs(values).max(axis=axis, keepdims=True))[1])


class _SimplexDictionaries:
    """A batch of simplex dictionaries, where each row represents ``basic = value - cells . nonbasic``."""

    def __init__(self, gains: np.ndarray, coefs: np.ndarray, rhs: np.ndarray):
        n_problems, self.height, self.width = coefs.shape
        self.cells = np.zeros((n_problems, self.height + 2, self.width + 2))
        self.cells[:, :_OBJECTIVE] = np.dstack([coefs, -np.ones_like(rhs), rhs])
        self.cells[:, _OBJECTIVE, : self.width] = -gains
        self.cells[:, _INFEASIBILITY, _HELPER_COLUMN] = 1
        self.nonbasic = np.tile(
            [*range(self.width), _AUXILIARY_VARIABLE], (n_problems, 1)
        )
        self.basic = np.tile(self.width + np.arange(self.height), (n_problems, 1))

    def make_feasible(self) -> np.ndarray:
        """Run phase one: relax all constraints by one auxiliary variable and minimise it. Return a feasibility mask."""
        rhs = self.cells[:, :_OBJECTIVE, _VALUE]
        max_violation = np.maximum(-rhs.min(axis=1), 0)
        violated_indices = np.flatnonzero(max_violation)
        self.pivot(
            violated_indices,
            rhs[violated_indices].argmin(axis=1),
            np.full(len(violated_indices), self.width),
        )
        self.improve(violated_indices, _INFEASIBILITY)
        feasible = (
            -self.cells[:, _INFEASIBILITY, _VALUE]
            <= _ZERO_TOLERANCE + _CANCELLATION_TOLERANCE * max_violation
        )
        aux_basic_indices, row = np.nonzero(
            (self.basic == _AUXILIARY_VARIABLE) & feasible[:, None]
        )
        self.pivot(
            aux_basic_indices,
            row,
            np.abs(self.cells[aux_basic_indices, row, :_VALUE]).argmax(axis=1),
        )
        self.cells[:, :, :_VALUE] *= (self.nonbasic != _AUXILIARY_VARIABLE)[:, None]
        return feasible

    def improve(self, active: np.ndarray, objective_row: int) -> np.ndarray:
        """Pivot until ``objective_row`` is optimal. Return the column along which each problem is unbounded, or -1.

        Dantzig's rule is fast but can cycle, so problems that need many pivots fall back to Bland's rule.
        """
        unbounded_column = np.full(len(self.cells), -1)
        n_pivots = 0
        while len(
            active := active[
                self.cells[active, objective_row, :_VALUE].min(axis=1)
                < -_ZERO_TOLERANCE
            ]
        ):
            if n_pivots > PIVOTS_PER_LINE * (self.height + self.width):
                raise ArithmeticError(
                    f"{len(active)} problems are still not solved after {n_pivots} pivots"
                )
            use_bland = n_pivots > 4 * (self.height + self.width)
            reduced_costs = self.cells[active, objective_row, :_VALUE]
            column = np.where(
                reduced_costs < -_ZERO_TOLERANCE,
                self.nonbasic[active] if use_bland else reduced_costs,
                np.inf,
            ).argmin(axis=1)
            entering_coefs = self.cells[active, :_OBJECTIVE, column]
            rhs = np.maximum(self.cells[active, :_OBJECTIVE, _VALUE], 0)
            ratios = np.divide(
                rhs,
                entering_coefs,
                out=np.full_like(rhs, np.inf),
                where=entering_coefs > _ZERO_TOLERANCE,
            )
            is_min_ratio = ratios <= ratios.min(axis=1, keepdims=True) * (
                1 + _CANCELLATION_TOLERANCE
            )
            row = np.where(
                is_min_ratio,
                self.basic[active] if use_bland else -entering_coefs,
                np.inf,
            ).argmin(axis=1)
            has_leaving_row = np.isfinite(ratios).any(axis=1)
            unbounded_column[active[~has_leaving_row]] = column[~has_leaving_row]
            active = active[has_leaving_row]
            n_pivots = n_pivots + 1
            self.pivot(active, row[has_leaving_row], column[has_leaving_row])
        return unbounded_column

    def pivot(self, indices: np.ndarray, row: np.ndarray, column: np.ndarray) -> None:
        """Exchange one basic and one nonbasic variable in each of the selected dictionaries."""
        entering_coefs = self.cells[indices, :, column]
        pivot_element = self.cells[indices, row, column][:, None]
        new_row = self.cells[indices, row] / pivot_element
        delta = entering_coefs[:, :, None] * new_row[:, None]
        updated = self.cells[indices] - delta
        self.cells[indices] = np.where(
            np.abs(updated) > _CANCELLATION_TOLERANCE * np.abs(delta), updated, 0
        )
        self.cells[indices, row] = new_row
        self.cells[indices, :, column] = -entering_coefs / pivot_element
        self.cells[indices, row, column] = 1 / pivot_element[:, 0]
        self.basic[indices, row], self.nonbasic[indices, column] = (
            self.nonbasic[indices, column],
            self.basic[indices, row],
        )

    def point_and_ray(
        self, unbounded_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each problem's basic solution and its ray along ``unbounded_column`` (zero if there is none)."""
        indices = np.arange(len(self.cells))
        point, ray = np.zeros((2, len(indices), self.width + self.height + 1))
        point[indices[:, None], self.basic] = np.maximum(
            self.cells[:, :_OBJECTIVE, _VALUE], 0
        )
        ray[indices[:, None], self.basic] = -self.cells[
            indices, :_OBJECTIVE, unbounded_column
        ]
        ray[indices, self.nonbasic[indices, unbounded_column]] = 1
        return (
            point[:, : self.width],
            ray[:, : self.width] * (unbounded_column >= 0)[:, None],
        )
