"""Convergence check for iterative fits. The iteration limit only guards against non-convergence."""

import warnings

MAX_ITERATIONS = 2000


def check_converged(model_name: str, num_iterations: int) -> None:
    """Warn if a fit stopped at the iteration limit instead of converging within tolerance."""
    if num_iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"{model_name} did not converge in {num_iterations} steps",
            RuntimeWarning,
            stacklevel=2,
        )
