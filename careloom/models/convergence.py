"""Warnings for model fits that stop before converging."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit before meeting its convergence tolerance."""


def warn_if_not_converged(model: str, iterations: int, limit: int) -> None:
    """Issue a `ConvergenceWarning` if the fit reached its iteration limit."""
    if iterations >= limit:
        warnings.warn(
            f"{model} ended at its limit of {limit} iterations.", ConvergenceWarning, 3
        )
