"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). When each matrix product
requires scanning a large table, multiplying a dozen vectors costs little more than multiplying one,
so the correction equations of a block are solved together and share their matrix products.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Applies the matrix to each column of its argument.
LinearOperator = Callable[[np.ndarray], np.ndarray]

# A unit vector whose component orthogonal to the search space is below this is just rounding noise.
_RANK_TOLERANCE = 1e-8


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)


def _column_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=0)


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against an orthonormal ``basis``, dropping dependent ones."""
    projected = _project_out(_safe_divide(vectors, _column_norms(vectors)), basis)
    left_vectors, singular_values, _ = np.linalg.svd(projected, full_matrices=False)
    return np.linalg.qr(
        _project_out(left_vectors[:, singular_values > _RANK_TOLERANCE], basis)
    ).Q


def minres(
    matmat: LinearOperator, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system per column (Paige and Saunders, 1975).

    ``matmat`` may apply a different matrix to each column. Iteration stops early once every
    relative residual is at most ``tolerance``.
    """
    residual = rhs_norms = _column_norms(rhs)
    solution = direction = prev_direction = prev_vector = np.zeros_like(rhs)
    vector = _safe_divide(rhs, rhs_norms)
    beta = np.zeros_like(rhs_norms)
    cos, prev_cos, sin, prev_sin = 1.0, 1.0, 0.0, 0.0
    for _ in range(max_steps):
        # Lanczos step: compute the next column of the tridiagonal matrix.
        next_vector = matmat(vector) - beta * prev_vector
        alpha = (next_vector * vector).sum(axis=0)
        next_vector -= alpha * vector
        next_beta = _column_norms(next_vector)

        # Apply the previous two Givens rotations and a new one to keep the matrix triangular.
        epsilon = prev_sin * beta
        delta = cos * prev_cos * beta + sin * alpha
        gamma_bar = cos * alpha - sin * prev_cos * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cos, prev_sin = cos, sin
        cos = _safe_divide(gamma_bar, gamma)
        sin = _safe_divide(next_beta, gamma)

        next_direction = _safe_divide(
            vector - delta * direction - epsilon * prev_direction, gamma
        )
        solution = solution + cos * residual * next_direction
        residual = -sin * residual
        if (np.abs(residual) <= tolerance * rhs_norms).all():
            break
        prev_direction = direction
        direction = next_direction
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


@dataclass(frozen=True)
class JacobiDavidson:
    """Block Jacobi-Davidson solver. Settings affect the number of matrix products, not the result.

    ``guard_vectors`` extra eigenpairs are refined to separate clustered eigenvalues faster. The
    search space restarts when it reaches ``max_blocks`` blocks. An eigenpair is locked once its
    residual norm is at most ``tolerance`` (default: 16 times float64 machine epsilon) times the
    largest eigenvalue magnitude.
    """

    guard_vectors: int = 12
    inner_steps: int = 6
    inner_tolerance: float = 0.01
    max_blocks: int = 8
    tolerance: float = 2.0**-48
    max_rounds: int = 1000
    seed: int = 42

    def _corrections(
        self,
        matmat: LinearOperator,
        deflation_basis: np.ndarray,
        shifts: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        """Approximately solve P (A - shift) P t = -residual; P projects out ``deflation_basis``."""

        def correction_operator(vectors: np.ndarray) -> np.ndarray:
            projected = _project_out(vectors, deflation_basis)
            return _project_out(matmat(projected) - shifts * projected, deflation_basis)

        return minres(
            correction_operator, -residuals, self.inner_steps, self.inner_tolerance
        )

    def leading_pairs(
        self, matmat: LinearOperator, dimension: int, n_pairs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``n_pairs`` top eigenvalues, descending, and unit eigenvector columns."""
        block_size = min(n_pairs + self.guard_vectors, dimension)
        locked_vectors = basis = a_basis = np.empty((dimension, 0))
        locked_values = np.empty(0)
        new_block = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(dimension, block_size))
        ).Q
        for _ in range(self.max_rounds):
            basis = np.hstack([basis, new_block])
            a_basis = np.hstack([a_basis, matmat(new_block)])
            ritz_values, rotation = np.linalg.eigh(
                (basis.T @ a_basis + a_basis.T @ basis) / 2
            )
            ritz_values = ritz_values[::-1]
            rotation = rotation[:, ::-1]
            basis = basis @ rotation
            a_basis = a_basis @ rotation
            residuals = _project_out(
                a_basis - ritz_values * basis, np.hstack([locked_vectors, basis])
            )

            atol = self.tolerance * np.abs([*locked_values, *ritz_values]).max()
            n_converged = np.logical_and.accumulate(
                _column_norms(residuals) <= atol
            ).sum()
            locked_vectors = np.hstack([locked_vectors, basis[:, :n_converged]])
            locked_values = np.append(locked_values, ritz_values[:n_converged])
            max_unlocked = ritz_values[n_converged:].max(initial=-np.inf)
            if np.count_nonzero(locked_values >= max_unlocked - atol) >= min(
                n_pairs, dimension
            ):
                top_indices = np.argsort(-locked_values, kind="stable")[:n_pairs]
                return locked_values[top_indices], locked_vectors[:, top_indices]

            needs_restart = (
                len(ritz_values) - n_converged >= self.max_blocks * block_size
            )
            retained = slice(
                n_converged,
                (
                    n_converged + self.max_blocks * block_size // 2
                    if needs_restart
                    else None
                ),
            )
            active = slice(n_converged, n_converged + block_size)
            deflation_basis = np.hstack([locked_vectors, basis[:, active]])
            residuals = residuals[:, active]
            basis = basis[:, retained]
            a_basis = a_basis[:, retained]
            full_basis = np.hstack([locked_vectors, basis])
            corrections = self._corrections(
                matmat, deflation_basis, ritz_values[active], residuals
            )
            new_block = _orthonormalize_against(corrections, full_basis)
            if not new_block.size:
                new_block = _orthonormalize_against(residuals, full_basis)
        raise ArithmeticError(
            f"the eigenpairs have not converged in {self.max_rounds} rounds"
        )
