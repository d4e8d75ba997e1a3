"""Fixed-point solver that computes one value per graph node in as few passes over the edges as possible.

Plain fixed-point iteration converges slowly, and every iteration requires a join. Instead, each new value is a
linear combination of recent proposed values, weighted to minimize the residual (Anderson acceleration; Walker and Ni,
SIAM J. Numer. Anal. 2011). Values stay in a DataFrame; each iteration collects only a few aggregates to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.scratch import materialize, release

ANDERSON_DEPTH = 8
"""Number of recent iterations used for Anderson mixing."""


def solve_fixed_point(
    nodes_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 500,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Iteratively update the ``value`` column until no node's error exceeds ``tolerance``.

    ``step`` must add three columns: ``move`` (the residual, i.e. the change the update rule would make), ``weight``
    (the relative weight of that residual) and ``error`` (compared with the tolerance). ``store`` materializes
    the state after each iteration.
    """
    empty_history = F.array().cast("array<double>")
    state_df = nodes_df.withColumns(
        {"_proposals": empty_history, "_moves": empty_history}
    )
    state_exprs = [
        *nodes_df.columns,
        "error",
        f"slice(array_prepend(_proposals, value + move), 1, {ANDERSON_DEPTH}) AS _proposals",
        f"slice(array_prepend(_moves, move * sqrt(weight)), 1, {ANDERSON_DEPTH}) AS _moves",
    ]
    inner_products = F.array(
        *(
            F.expr(f"sum(_moves[0] * get(_moves, {lag}))")
            for lag in range(ANDERSON_DEPTH)
        )
    )
    gram, previous_states = np.zeros((0, 0)), []
    for _ in range(max_iterations):
        state_df = store(step(state_df).selectExpr(*state_exprs))
        release(*previous_states)
        previous_states = [state_df]
        max_error, latest_products = state_df.agg(
            F.zeroifnull(F.max("error")), inner_products
        ).first()
        if max_error <= tolerance:
            return state_df.select(nodes_df.columns)
        gram = _update_gram_matrix(gram, latest_products)
        state_df = state_df.withColumn("value", _anderson_mix(gram)).drop("error")
    raise RuntimeError(
        f"No convergence in {max_iterations} passes; the error is still {max_error:.3g}"
    )


def _update_gram_matrix(gram: np.ndarray, inner_products: list[float]) -> np.ndarray:
    """Return the updated Gram matrix of the residual history, ordered newest first."""
    num_retained = min(len(gram), ANDERSON_DEPTH - 1)
    updated = np.empty((num_retained + 1, num_retained + 1))
    updated[1:, 1:] = gram[:num_retained, :num_retained]
    updated[0, :] = updated[:, 0] = inner_products[: num_retained + 1]
    return updated


def _anderson_mix(gram: np.ndarray) -> Column:
    """Combine the proposed values using weights that sum to 1 and minimize the combined residual norm."""
    norms = np.sqrt(gram.diagonal())
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-8 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    terms = F.zip_with(
        "_proposals",
        F.lit((weights / weights.sum()).tolist()),
        lambda value, weight: value * weight,
    )
    return F.aggregate(F.array_compact(terms), F.lit(0.0), lambda acc, term: acc + term)
