"""Ridge logistic regression on categorical factors, fitted with Newton's method.

Each iteration runs one Spark aggregation, which returns a row per pair of co-occurring codes, and
solves a sparse linear system with one unknown per code. Rare codes make the problem so
ill-conditioned that MLlib's solver needs hundreds of passes, while this one converges in under ten.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, explode, expr, lit

from roadtoll.operators.counting import aggregate_by_factor
from roadtoll.storage import cached, create_small_df

# Coefficients are held on the driver, so inputs with more distinct codes than this are rejected.
MAX_TERMS = 1_000_000
MAX_STEPS = 100
STEP_TOLERANCE = 1e-6

_RESULT_SCHEMA = "factor string, code int, n bigint, coefficient double"

# The upper triangle of a symmetric matrix in COO format: row indices, column indices and values.
_Triangle = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_logistic(
    counts: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Fit the model and return the row count and coefficient for each factor code and 'intercept'.

    ``counts`` is a materialized table of factor codes with their row count (``n``) and number of
    positive outcomes (``events``). Each code has a 0/1 indicator. The objective is the mean log
    loss plus ``penalty`` times the sum of squared coefficients, excluding the intercept. The
    result is empty unless both positive and negative outcomes are present.
    """
    spark = counts.sparkSession
    factors = ["intercept", *factors]
    counts = counts.withColumn("intercept", lit(0))
    totals = aggregate_by_factor(
        counts, factors, F.sum("n").alias("n"), F.sum("events").alias("events")
    )
    terms = totals.limit(MAX_TERMS + 1).collect()
    if len(terms) > MAX_TERMS:
        raise ValueError(
            f"More than {MAX_TERMS} different codes; see unlisted_code_audit."
        )
    terms.sort(key=lambda term: (factors.index(term.factor), term.code))
    if not terms or terms[0].events in (0, terms[0].n):
        return create_small_df(spark, [], _RESULT_SCHEMA)

    def build_term_index_sql(factor: str) -> str:
        pairs = (
            f"{term.code}, {i}" for i, term in enumerate(terms) if term.factor == factor
        )
        return f"map({', '.join(pairs)})[{factor}]"

    design_matrix = counts.selectExpr(
        f"array({', '.join(map(build_term_index_sql, factors))}) AS terms",
        f"n / {terms[0].n} AS weight",
        "events / n AS rate",
    )
    initial_guess = np.zeros(len(terms))
    initial_guess[0] = np.log(terms[0].events / (terms[0].n - terms[0].events))
    with cached(design_matrix):
        coefficients = _fit_newton(design_matrix, len(factors), initial_guess, penalty)
    rows = [
        (t.factor, t.code, t.n, value) for t, value in zip(terms, coefficients.tolist())
    ]
    return create_small_df(spark, rows, _RESULT_SCHEMA)


def probability(model: DataFrame) -> Column:
    """Predict the outcome probability with a ``fit_logistic`` model, ignoring unseen codes."""
    effects = defaultdict(list)
    for factor, code, _, coefficient in sorted(model.collect()):
        effects["0" if factor == "intercept" else factor].append(
            f"{code}, {coefficient!r}D"
        )
    terms = (
        f"coalesce(map({', '.join(pairs)})[{key}], 0)" for key, pairs in effects.items()
    )
    return 1 / (1 + exp(-expr(" + ".join(["0D", *terms]))))


def _fit_newton(
    design_matrix: DataFrame, n_factors: int, initial_guess: np.ndarray, penalty: float
) -> np.ndarray:
    ridge = np.r_[0.0, np.full(len(initial_guess) - 1, penalty)]
    coefficients = initial_guess
    best_objective = np.inf
    step = np.zeros(len(initial_guess))
    for _ in range(MAX_STEPS):
        candidate = coefficients + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_matrix, n_factors, candidate
        )
        objective = loss + ridge @ candidate**2
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            continue
        coefficients = candidate
        best_objective = objective
        step = -_solve_conjugate_gradient(
            hessian, 2 * ridge, gradient + 2 * ridge * coefficients
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefficients + step
    raise RuntimeError(f"The logistic model didn't converge in {MAX_STEPS} steps.")


def _compute_loss_and_derivatives(
    design_matrix: DataFrame, n_factors: int, coefficients: np.ndarray
) -> tuple[float, np.ndarray, _Triangle]:
    """Compute the mean log loss, gradient and Hessian at ``coefficients`` in one aggregation."""
    margin_sql = " + ".join(f"coefficients[terms[{k}]]" for k in range(n_factors))
    sums = (
        design_matrix.withColumn("coefficients", lit(coefficients))
        .selectExpr("terms", "weight", "rate", f"{margin_sql} AS z")
        .selectExpr(
            "terms",
            "weight * (greatest(z, 0) + log1p(exp(-abs(z))) - rate * z) AS loss",
            "weight * (1 / (1 + exp(-z)) - rate) AS slope",
            "weight / (2 + 2 * cosh(z)) AS curvature",
        )
        .withColumn("i", explode("terms"))
        .withColumn("j", explode("terms"))
        .where("i <= j")
        .groupBy("i", "j")
        .sum("loss", "slope", "curvature")
    )
    entries = sums.toArrow().sort_by([("i", "ascending"), ("j", "ascending")])
    i, j, loss, gradient_values, hessian_values = (
        column.to_numpy() for column in entries
    )
    return loss[0], gradient_values[i == j], (i, j, hessian_values)


def _solve_conjugate_gradient(
    matrix: _Triangle, ridge: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve (matrix + diag(ridge)) x = rhs with the preconditioned conjugate gradient method."""
    i, j, values = matrix
    size = len(rhs)
    diagonal = values[i == j] + ridge
    off_diagonal = values * (i != j)

    def matvec(x: np.ndarray) -> np.ndarray:
        upper = np.bincount(i, off_diagonal * x[j], size)
        lower = np.bincount(j, off_diagonal * x[i], size)
        return diagonal * x + upper + lower

    solution = np.zeros(size)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * size):
        if error <= 1e-20 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
