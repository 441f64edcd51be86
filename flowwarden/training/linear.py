"""Linear models for large training sets, fitted by Newton's method with gradients and Hessians aggregated in Spark.

Flow features are few but strongly correlated. MLlib's quasi-Newton solvers therefore need hundreds of passes, while
the exact Hessian reaches the minimum of the same objective in a few dozen.

The loss of a row with signed margin m is ``width * softplus((reach - m) / width)``, where ``reach`` is the target
margin and ``width`` the smoothing width. This is the logistic loss for reach 0 and width 1, and it converges to the
hinge loss for reach 1 as the width shrinks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml import classification as mllib

from flowwarden.training import mllib_models
from flowwarden.training.blocks import Block, TrainingBlocks, add_up

# Step sizes that the line search evaluates in a single pass.
_LENGTHS = np.append(
    0.5 ** np.array([0, 0.5, 1, 1.5, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 26, 30]), 0
)
_NARROWING = 4
# Small enough for a slice of scaled rows to fit in the CPU cache.
_SLICE_ROWS = 2_048
# Curvature below this fraction of the maximum is ignored. This perturbs the step but does not move the minimum.
_FLAT = 1e-12


def _iter_scaled_slices(
    blocks: Iterator[Block], scaling: tuple, attack_weight: float
) -> Iterator[tuple]:
    """Yield slices of scaled features with an intercept column, along with each row's signed label and weight."""
    center, scale = scaling
    for values, is_attack, _ in blocks:
        for start in range(0, len(values), _SLICE_ROWS):
            row_slice = slice(start, start + _SLICE_ROWS)
            rows = np.ones((len(is_attack[row_slice]), len(center) + 1))
            np.multiply(values[row_slice] - center, 1 / scale, out=rows[:, :-1])
            yield rows, 2.0 * is_attack[row_slice] - 1, np.where(
                is_attack[row_slice], attack_weight, 1.0
            )


def _compute_derivatives(
    blocks: Iterator[Block], point: np.ndarray, reach: float, width: float, **reading
) -> tuple:
    """Return the total loss, its gradient and Hessian, and the duality gap caused by smoothing the hinge loss."""
    loss = 0.0
    gap = 0.0
    gradient = np.zeros(len(point))
    hessian = np.zeros((len(point), len(point)))
    for rows, signs, weights in _iter_scaled_slices(blocks, **reading):
        violation = (reach - signs * (rows @ point)) / width
        decay = np.exp(-np.minimum(np.abs(violation), 100))
        tail = decay / (1 + decay)
        loss += width * weights @ (np.maximum(violation, 0) + np.log1p(decay))
        gap += width * weights @ (np.abs(violation) * tail)
        gradient -= (weights * signs * np.where(violation > 0, 1 - tail, tail)) @ rows
        active = np.flatnonzero(tail > _FLAT)
        weighted_rows = (
            rows[active] * np.sqrt(weights * tail * (1 - tail) / width)[active, None]
        )
        hessian += weighted_rows.T @ weighted_rows
    return loss, gradient, hessian, gap


def _compute_line_search_losses(
    blocks: Iterator[Block], line: np.ndarray, reach: float, width: float, **reading
) -> tuple:
    """Return the total loss at each step size in ``_LENGTHS``. ``line`` holds the origin and the search direction."""
    losses = np.zeros(len(_LENGTHS))
    for rows, signs, weights in _iter_scaled_slices(blocks, **reading):
        margins, margin_deltas = signs * (line @ rows.T)
        violation = (reach - margins - np.outer(_LENGTHS, margin_deltas)) / width
        losses += (
            width
            * (
                np.maximum(violation, 0)
                + np.log1p(np.exp(-np.minimum(np.abs(violation), 100)))
            )
            @ weights
        )
    return (losses,)


def _minimize_objective(
    estimator: Estimator, examples: TrainingBlocks, hinge: bool
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept, iterating until the estimated suboptimality is within tolerance."""
    loss_kwargs = {
        "scaling": examples.scaling(),
        "attack_weight": examples.attack_weight,
        "reach": float(hinge),
    }
    penalty = np.append(
        np.full(
            examples.feature_count, estimator.getRegParam() * examples.total_weight
        ),
        0,
    )
    point, width = np.zeros(len(penalty)), 1.0
    for _ in range(estimator.getMaxIter()):
        derivatives_fn = partial(
            _compute_derivatives, point=point, width=width, **loss_kwargs
        )
        loss, gradient, hessian, gap = add_up(examples.blocks, derivatives_fn)
        gradient = gradient + penalty * point
        hessian = hessian + np.diag(penalty)
        # Precondition to a unit diagonal so that features on very different scales do not appear collinear.
        scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        preconditioned = hessian / np.outer(scales, scales) + _FLAT * np.eye(len(point))
        step = -np.linalg.solve(preconditioned, gradient / scales) / scales
        expected_decrease = -gradient @ step
        gap = gap if hinge else 0.0
        tolerance = estimator.getTol() * (loss + penalty @ point**2 / 2)
        if expected_decrease + gap <= tolerance:
            break
        (losses,) = add_up(
            examples.blocks,
            partial(
                _compute_line_search_losses,
                line=np.array([point, step]),
                width=width,
                **loss_kwargs,
            ),
        )
        candidates = point + np.outer(_LENGTHS, step)
        objectives = losses + candidates**2 @ penalty / 2
        point = candidates[objectives.argmin()]
        stalled = objectives.min() >= objectives[-1]
        if gap > tolerance / 2 and (stalled or expected_decrease <= gap):
            width /= _NARROWING
        elif stalled:
            break
    return point[:-1], float(point[-1])


def fit_logistic_regression(estimator: Estimator, examples: TrainingBlocks) -> Model:
    return mllib_models.build_linear_model(
        mllib.LogisticRegressionModel,
        estimator,
        *_minimize_objective(estimator, examples, hinge=False),
    )


def fit_linear_svm(estimator: Estimator, examples: TrainingBlocks) -> Model:
    return mllib_models.build_linear_model(
        mllib.LinearSVCModel,
        estimator,
        *_minimize_objective(estimator, examples, hinge=True),
    )
