"""L-BFGS optimiser for the smooth, convex loss functions of small models."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 12


def minimise(
    loss_fn: LossFunction,
    initial_params: np.ndarray,
    iterations: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS on a function that returns (loss, gradient). Warns if it does not converge."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = -_newton_direction(gradient, history)
        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(1.0, abs(loss)):
            return params
    warnings.warn(
        f"the fit had not settled after {iterations} iterations", stacklevel=2
    )
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
