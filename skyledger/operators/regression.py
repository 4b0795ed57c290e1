"""Least squares from aggregated sufficient statistics.

The data are reduced by Spark to sums of products (a Gram matrix whose size
is the number of unknowns squared, independent of the number of rows), and
only that small system is solved: the same split as Spark ML's normal-equation
solver. Where the unknowns are linearly dependent the least-norm solution is
returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def two_driver_sums(df: DataFrame, y: str, x1: str, x2: str, group: list[str] | None = None) -> DataFrame:
    """Sums needed to fit ``y ~ b1*x1 + b2*x2`` (no intercept) and its r2."""
    group = group or []
    agg = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(x1) * F.col(x1)).alias("s11"),
        F.sum(F.col(x1) * F.col(x2)).alias("s12"),
        F.sum(F.col(x2) * F.col(x2)).alias("s22"),
        F.sum(F.col(x1) * F.col(y)).alias("r1"),
        F.sum(F.col(x2) * F.col(y)).alias("r2"),
        F.sum(F.col(y) * F.col(y)).alias("syy"),
        F.sum(F.col(y)).alias("sy"),
    ]
    return df.groupBy(*group).agg(*agg) if group else df.agg(*agg)


def two_driver_solution(rel_tol: float = 1e-12) -> tuple[Column, Column, Column]:
    """Columns ``(b1, b2, r2)`` over the output of :func:`two_driver_sums`.

    A full-rank Gram matrix is inverted directly. A singular one (rank 1) has
    pseudo-inverse G / trace(G)^2, which gives the least-norm solution; a zero
    matrix gives zero rates. r2 is 1 - RSS / TSS with TSS about the mean, null
    when TSS is 0.
    """
    a, b, c = F.col("s11"), F.col("s12"), F.col("s22")
    r1, r2 = F.col("r1"), F.col("r2")
    det = a * c - b * b
    trace = a + c
    full = det > F.lit(rel_tol) * trace * trace
    t2 = trace * trace
    b1 = (
        F.when(full, (c * r1 - b * r2) / det)
        .when(trace > 0, (a * r1 + b * r2) / t2)
        .otherwise(F.lit(0.0))
    )
    b2 = (
        F.when(full, (a * r2 - b * r1) / det)
        .when(trace > 0, (b * r1 + c * r2) / t2)
        .otherwise(F.lit(0.0))
    )
    rss = F.col("syy") - 2 * (b1 * r1 + b2 * r2) + (b1 * b1 * a + 2 * b1 * b2 * b + b2 * b2 * c)
    tss = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    r2_col = F.when(tss > 0, F.lit(1.0) - rss / tss)
    return b1, b2, r2_col


def least_norm_solve(gram, rhs):
    """Least-norm solution of ``gram @ b = rhs`` for a small symmetric system (NumPy on the driver).

    Inputs are the already aggregated normal equations, whose size is the
    number of unknowns squared.
    """
    import numpy as np

    g = np.asarray(gram, dtype=float)
    r = np.asarray(rhs, dtype=float)
    return np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ r
