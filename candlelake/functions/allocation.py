"""Single-portfolio optimisation subject to exposure caps, a turnover budget and a risk budget.

Uses a primal-dual interior-point method (Boyd and Vandenberghe, "Convex Optimization", 11.7). The rank of a sample
covariance matrix is at most the number of dates, and only a few constraints span more than one symbol. Each
Newton system is therefore block-diagonal plus low rank, and is solved with the Woodbury identity: time and memory
scale linearly with the number of positions, and the covariance matrix is never materialised.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200
# Convergence tolerance: the maximum gap to the optimal annual return.
TOLERANCE = 1e-6
# Keeps the Newton system well conditioned when a position is constrained only by the low-rank term.
_DAMPING = 1e-7


@dataclass(frozen=True)
class AllocationProblem:
    """Maximise `expected @ x` over exposures `0 <= x <= caps`, subject to:

    - the total exposure of each symbol, indexed by `symbols`, is at most its entry in `symbol_caps`,
    - `groups @ x <= group_caps`,
    - `sum(abs(x - held)) <= max_turnover`, and
    - the Euclidean norm of `x @ loadings` is at most 1.
    """

    expected: np.ndarray
    loadings: np.ndarray
    held: np.ndarray
    caps: np.ndarray
    symbols: np.ndarray
    symbol_caps: np.ndarray
    groups: np.ndarray
    group_caps: np.ndarray
    max_turnover: float

    def best(self, start: np.ndarray) -> np.ndarray:
        """Solve for the optimal exposures from a positive, feasible `start` with slack in the turnover budget.

        Iterates on the exposures `x` and auxiliary bounds `t` on their absolute changes. Intermediate iterates may
        violate the risk budget, which avoids tiny steps along its curved boundary. Raises `ArithmeticError` if the
        solver does not converge within `MAX_STEPS` iterations.
        """
        x, t = self._inner_point(start)
        slack = self._room(x, t)
        duals = np.abs(self.expected).max() / len(slack) / slack
        step_size = 1.0
        for _ in range(MAX_STEPS):
            duality_gap, (grad_x, grad_t), actual_slack = (
                duals @ slack,
                self._pressure(x, duals),
                self._room(x, t),
            )
            # Weak duality bounds the suboptimality, as every feasible point lies within the turnover budget.
            bound = duals @ actual_slack + self.max_turnover * (
                2 * abs(self.expected - grad_x).max() + abs(grad_t).max()
            )
            if bound < TOLERANCE and actual_slack.min() >= 0:
                return x
            # Target a tenth of the duality gap after a full step, and apply more centring after a short one.
            target_duals = (
                max(max(0.1, (1 - step_size) ** 2) * duality_gap, TOLERANCE / 4)
                / len(slack)
                / slack
            )
            grad_x, grad_t = self._pressure(
                x, target_duals + duals / slack * (slack - actual_slack)
            )
            dx, dt = self._newton_step(x, duals, slack, self.expected - grad_x, -grad_t)
            slack_used = self._usage(x, dx, dt) + slack - actual_slack
            dual_step = target_duals - duals + duals / slack * slack_used
            step_size = 0.95 / max(
                0.95, (-dual_step / duals).max(), (slack_used / slack).max()
            )
            x = x + step_size * dx
            t = t + step_size * dt
            duals = duals + step_size * dual_step
            slack = slack - step_size * slack_used
        raise ArithmeticError(f"no optimum within {MAX_STEPS} steps")

    def _inner_point(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find an interior point by shifting `start` towards uniform exposures that use at most half of any cap."""
        ones = np.ones_like(start)
        cap_usage = np.r_[
            1 / self.caps,
            np.bincount(self.symbols) / self.symbol_caps,
            self.groups @ ones / self.group_caps,
        ]
        uniform_exposure = 0.5 / max(
            cap_usage.max(), np.linalg.norm(ones @ self.loadings), 1 / start.mean()
        )
        turnover_slack = self.max_turnover - abs(start - self.held).sum()
        x = start + (uniform_exposure - start) * min(
            0.5, turnover_slack / 4 / start.sum()
        )
        return x, abs(x - self.held) + turnover_slack / 4 / len(x)

    def _usage(self, x: np.ndarray, dx: np.ndarray, dt: np.ndarray) -> np.ndarray:
        """Return the slack that the step `(dx, dt)` from `x` consumes in each constraint, to first order."""
        risk_change = 2 * (x @ self.loadings) @ (dx @ self.loadings)
        return np.r_[
            -dx,
            dx,
            dx - dt,
            -dx - dt,
            np.bincount(self.symbols, dx),
            self.groups @ dx,
            dt.sum(),
            risk_change,
        ]

    def _room(self, x: np.ndarray, t: np.ndarray) -> np.ndarray:
        bounds = np.r_[
            0 * x,
            self.caps,
            self.held,
            -self.held,
            self.symbol_caps,
            self.group_caps,
            self.max_turnover,
            1,
        ]
        return bounds - self._usage(x / 2, x, t)

    def _by_kind(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values,
            np.cumsum(
                [len(self.held)] * 4 + [len(self.symbol_caps), len(self.group_caps), 1]
            ),
        )

    def _pressure(
        self, x: np.ndarray, duals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the constraint gradients with respect to `x` and `t`, weighted by the dual variables."""
        floor, cap, buy, sell, symbol, group, turnover, risk = self._by_kind(duals)
        coupling_grad = (
            symbol[self.symbols]
            + group @ self.groups
            + 2 * risk * (self.loadings @ (x @ self.loadings))
        )
        return cap - floor + buy - sell + coupling_grad, turnover - buy - sell

    def _newton_step(
        self,
        x: np.ndarray,
        duals: np.ndarray,
        slack: np.ndarray,
        rhs_x: np.ndarray,
        rhs_t: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve the Newton system: eliminate `t`, and solve for `x` in factor form."""
        floor, cap, buy, sell, symbol, group, turnover, risk = self._by_kind(
            duals / slack
        )
        t_diagonal = buy + sell
        xt_coupling = (sell - buy) / (buy + sell)
        turnover_weight = 1 / (1 / turnover + (1 / t_diagonal).sum())
        factors = np.column_stack(
            [
                self.loadings * np.sqrt(2 * duals[-1]),
                2 * self.loadings @ (x @ self.loadings) * np.sqrt(risk),
                self.groups.T * np.sqrt(group),
                xt_coupling * np.sqrt(turnover_weight),
            ]
        )
        solve = _build_linear_solver(
            floor + cap + 4 * buy * sell / t_diagonal + _DAMPING,
            self.symbols,
            symbol,
            factors,
        )
        dx = solve(
            rhs_x - xt_coupling * (rhs_t - turnover_weight * (rhs_t / t_diagonal).sum())
        )
        uncorrected_dt = rhs_t / t_diagonal - xt_coupling * dx
        return dx, uncorrected_dt - turnover_weight * uncorrected_dt.sum() / t_diagonal


def _build_linear_solver(
    diagonal: np.ndarray,
    block_ids: np.ndarray,
    block_weights: np.ndarray,
    factors: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a solver for the sum of a diagonal matrix, contiguous constant blocks and `factors @ factors.T`."""
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    scale = (1 / np.sqrt(diagonal))[:, None]
    block_sums = np.bincount(block_ids, 1 / diagonal)
    shrinkage = ((1 - 1 / np.sqrt(1 + block_weights * block_sums)) / block_sums)[
        :, None
    ]

    def whiten_blocks(matrix: np.ndarray) -> np.ndarray:
        return (
            matrix
            - scale
            * (shrinkage * np.add.reduceat(scale * matrix, block_starts))[block_ids]
        )

    # An orthonormal factor basis avoids catastrophic cancellation when the weights span many orders of magnitude.
    basis, singular_values, _ = np.linalg.svd(
        whiten_blocks(scale * factors), full_matrices=False
    )

    def solve(rhs: np.ndarray) -> np.ndarray:
        whitened = whiten_blocks(scale * rhs[:, None])
        coefficients = basis.T @ whitened
        residual = whitened - basis @ coefficients
        residual -= basis @ (basis.T @ residual)
        return (
            scale
            * whiten_blocks(
                residual + basis @ (coefficients / (1 + singular_values**2)[:, None])
            )
        ).ravel()

    return solve
