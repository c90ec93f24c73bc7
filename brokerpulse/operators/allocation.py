"""Proportional allocation of totals, subject to per-row ceilings or to row and column totals."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from brokerpulse.operators.joins import join_lookup
from brokerpulse.operators.ranking import compute_prefix_sums

_MAX_LOG_STEP = 8


def allocate_capped_shares(
    df: DataFrame,
    group: str,
    amount: Column,
    weight: Column,
    ceiling: Column,
    name: str,
) -> DataFrame:
    """Allocate each group's total ``amount`` by ``weight``, redistributing excess over ``ceiling``.

    Each row gets ``least(ceiling, factor * weight)``. Rows reach their ceiling in order of
    ``ceiling / weight``. Each cutoff in that order gives a candidate factor by assuming all earlier
    rows are capped. A wrong cutoff underestimates the factor, so the true factor is the maximum
    candidate and no iteration is needed.

    Weights must be positive, and a group's ceilings must sum to at least its total. ``df`` is read
    several times, so it should be materialized.
    """
    thresholds_df = df.withColumn("_capped_at", ceiling.cast("double") / weight)
    prefix_sums_df = compute_prefix_sums(
        thresholds_df, [group], "_capped_at", {"_given": ceiling, "_spent": weight}
    )
    totals_df = df.groupBy(group).agg(
        F.sum(amount).alias("_amount"), F.sum(weight).alias("_weight")
    )
    factors_df = (
        join_lookup(prefix_sums_df, totals_df, [group])
        .groupBy(group)
        .agg(expr("max(double(_amount - _given) / (_weight - _spent)) AS _factor"))
    )
    share = least(ceiling.cast("double"), col("_factor") * weight)
    return join_lookup(df, factors_df, [group]).withColumn(name, share).drop("_factor")


def fit_to_totals(
    df: DataFrame,
    weights: str,
    row_total: str,
    column_totals: Sequence[float],
    tolerance: float = 1e-11,
    max_iterations: int = 200,
) -> DataFrame:
    """Scale a tall, narrow matrix so that its rows and columns sum to the given totals.

    The array column ``weights`` holds one positive double per column total and is replaced by the
    scaled values. Row factors follow from the column factors, so only the latter are solved for,
    using Newton's method. Each iteration is one scan that returns a square matrix of sums.
    Iterative proportional fitting gives the same result, but can take thousands of iterations
    where this takes a few. ``df`` should be materialized.
    """
    target_totals = np.array(column_totals)
    log_factors = fallback_log_factors = np.zeros(len(target_totals))
    best_error = np.inf
    for _ in range(max_iterations):
        scaled_df = _scale_rows(df, weights, row_total, np.exp(log_factors))
        overlap = _column_overlap(scaled_df, weights, row_total, len(target_totals))
        current_totals = overlap.sum(axis=1)
        residuals = np.log(target_totals / current_totals)
        error = np.ptp(residuals)
        if error <= tolerance:
            return scaled_df
        if error > best_error + tolerance:
            # The step overshot: backtrack toward plain column scaling, which never increases the error.
            log_factors = (log_factors + fallback_log_factors) / 2
            continue
        fallback_log_factors = log_factors + residuals
        best_error = error
        # Scaling all factors equally has no effect, so the Jacobian is singular; adding 1 fixes that.
        step = np.linalg.solve(
            np.eye(len(target_totals)) - overlap / current_totals[:, None] + 1,
            residuals,
        )
        log_factors = log_factors + (step - step.mean()) / max(
            1, np.ptp(step) / _MAX_LOG_STEP
        )
    raise ArithmeticError(f"the totals were not met within {max_iterations} passes")


def _scale_rows(
    df: DataFrame, weights: str, row_total: str, factors: np.ndarray
) -> DataFrame:
    """Apply the column factors, and then scale each row to its total."""
    cells = [f"{weights}[{i}] * {factor}D" for i, factor in enumerate(factors)]
    scaled_cells = ", ".join(f"{cell} * _row_factor" for cell in cells)
    return (
        df.withColumn("_row_factor", expr(f"{row_total} / ({' + '.join(cells)})"))
        .withColumn(weights, expr(f"array({scaled_cells})"))
        .drop("_row_factor")
    )


def _column_overlap(
    scaled_df: DataFrame, weights: str, row_total: str, num_columns: int
) -> np.ndarray:
    """Return the Gram matrix of the columns, weighting each row by ``1 / row_total``.

    Off-diagonal entries measure how much one column's total falls as another's factor grows.
    """
    upper_indices = np.triu_indices(num_columns)
    index_pairs = zip(*upper_indices, strict=True)
    products = [
        f"sum({weights}[{i}] * {weights}[{j}] / {row_total})" for i, j in index_pairs
    ]
    overlap = np.zeros((num_columns, num_columns))
    overlap[upper_indices] = scaled_df.selectExpr(*products).first()
    return overlap + np.triu(overlap, 1).T
