"""Principal components of the symbols' one-minute returns.

Uses matrix-free LOBPCG (Knyazev, 2001). Each symbol's row holds its entries of the trial vectors
and of their images under the correlation matrix, computed by two joins with the sparse returns.
Each iteration builds its basis from the Ritz vectors, the previous search directions and the
residuals. Only inner products of the vectors are collected to the driver, so the same code path
scales to any number of symbols.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.returns import filter_by_min_return_count
from tickloom.runtime import materialize

_RESULT_SCHEMA = "symbol string, factor_no int, eigenvalue double, loading double"
# Factors close to the noise floor need many extra vectors to converge in a few iterations.
_OVERSAMPLING_VECTORS = 45
_CONVERGENCE_TOLERANCE = 1e-3
_ZERO_TOLERANCE = 1e-6


def return_factors(
    returns: DataFrame, num_factors: int = 3, min_returns: int = 10
) -> DataFrame:
    """Compute the symbol correlation matrix's top eigenvectors, treating missing returns as 0."""
    returns = filter_by_min_return_count(returns, min_returns)
    num_minutes = returns.select("minute_start").distinct().count()
    block_size = num_factors + _OVERSAMPLING_VECTORS
    empty_array = F.array().cast("array<double>")
    random_init = F.expr(
        f"transform(sequence(1, {block_size}), i -> xxhash64(symbol, i) / 1e19)"
    )
    symbols = materialize(
        _compute_scaling_stats(returns, num_minutes).withColumn("trial", random_init)
    )
    if symbols.isEmpty():
        return returns.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    means = _compute_gram_matrix(symbols, "trial")[0, 1:]
    symbols = symbols.withColumns({"basis": empty_array, "image": empty_array})

    while True:
        symbols = materialize(_extend_basis(symbols, returns, num_minutes, means))
        gram = _compute_gram_matrix(symbols, "basis", "image")
        eigenvalues, ritz_coeffs = _compute_ritz_pairs(gram[1:, 1:], block_size)
        residual_coeffs = np.vstack([-ritz_coeffs * eigenvalues, ritz_coeffs])
        residual_norms = np.sqrt(
            np.abs(np.diag(residual_coeffs.T @ gram[1:, 1:] @ residual_coeffs))
        )
        residual_norms /= np.maximum(eigenvalues, 1)
        if (residual_norms[:num_factors] <= _CONVERGENCE_TOLERANCE).all():
            return _compute_loadings(
                symbols, eigenvalues[:num_factors], ritz_coeffs[:, :num_factors]
            )

        residual_coeffs = residual_coeffs[:, residual_norms > 10 * _ZERO_TOLERANCE]
        direction_coeffs = (
            ritz_coeffs * (np.arange(len(ritz_coeffs)) >= len(eigenvalues))[:, None]
        )
        basis_coeffs = np.hstack([ritz_coeffs, direction_coeffs])
        means = gram[0, 1:] @ residual_coeffs
        symbols = symbols.withColumns(
            {
                "trial": _multiply_by_matrix(
                    F.concat("basis", "image"), residual_coeffs
                ),
                "basis": _multiply_by_matrix(F.col("basis"), basis_coeffs),
                "image": _multiply_by_matrix(F.col("image"), basis_coeffs),
            }
        )


def _compute_scaling_stats(returns: DataFrame, num_minutes: int) -> DataFrame:
    """Compute the stddev and mean / stddev over all minutes, dropping zero-variance symbols."""
    log_return = F.col("log_return")
    density = F.count("*") / max(num_minutes, 1)
    stddev = F.sqrt(
        density * (F.var_pop(log_return) + (1 - density) * F.avg(log_return) ** 2)
    )
    scaled_mean = F.try_divide(density * F.avg(log_return), stddev)
    stats = returns.groupBy("symbol").agg(
        stddev.alias("deviation"), scaled_mean.alias("mean")
    )
    return stats.where(F.col("deviation") > 0)


def _extend_basis(
    symbols: DataFrame, returns: DataFrame, num_minutes: int, means: np.ndarray
) -> DataFrame:
    """Append the trial vectors to ``basis`` and their correlation matrix products to ``image``.

    Each vector is treated as a portfolio, and ``means`` holds the portfolios' mean returns. The
    joins have no hot keys because there is at most one row per symbol and minute.
    """
    sum_exprs = ", ".join(f"sum(log_return * weights[{i}])" for i in range(len(means)))
    weighted_returns = F.expr(f"array({sum_exprs}) as weights")
    holdings = symbols.selectExpr(
        "symbol", "transform(trial, x -> x / deviation) as weights"
    )
    portfolios = (
        returns.join(holdings, "symbol").groupBy("minute_start").agg(weighted_returns)
    )
    moments = (
        returns.join(portfolios, "minute_start").groupBy("symbol").agg(weighted_returns)
    )
    image = F.zip_with(
        "weights",
        F.lit(means),
        lambda moment, mean: moment / num_minutes / F.col("deviation")
        - mean * F.col("mean"),
    )
    extended_cols = {
        "basis": F.concat("basis", "trial"),
        "image": F.concat("image", image),
    }
    return (
        symbols.join(moments, "symbol")
        .withColumns(extended_cols)
        .drop("trial", "weights")
    )


def _compute_gram_matrix(symbols: DataFrame, *vector_cols: str) -> np.ndarray:
    """Compute the Gram matrix of the ``mean`` column followed by the vectors in ``vector_cols``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (_to_matrix(batch[0]) for batch in batches if len(batch))
        products = np.ravel(sum((block.T @ block for block in blocks), 0.0))
        yield pa.record_batch({"cell": np.arange(len(products)), "part": products})

    cells = (
        symbols.select(F.concat(F.array("mean"), *vector_cols).alias("row"))
        .mapInArrow(compute_partial_gram, "cell bigint, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["sum"].to_numpy().reshape(round(len(cells) ** 0.5), -1)


def _compute_ritz_pairs(gram: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values and the basis coefficients of their orthonormal vectors."""
    basis_gram, projected_corr = np.hsplit(gram[: len(gram) // 2], 2)
    scale = 1 / np.sqrt(np.maximum(np.diag(basis_gram), _ZERO_TOLERANCE**2))
    gram_eigvals, gram_eigvecs = np.linalg.eigh(basis_gram * np.outer(scale, scale))
    independent = gram_eigvals > _ZERO_TOLERANCE
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, independent]
        / np.sqrt(gram_eigvals[independent])
    )
    ritz_values, rotation = np.linalg.eigh(orthonormal.T @ projected_corr @ orthonormal)
    return ritz_values[::-1][:count], orthonormal @ rotation[:, ::-1][:, :count]


def _compute_loadings(
    symbols: DataFrame, eigenvalues: np.ndarray, ritz_coeffs: np.ndarray
) -> DataFrame:
    """Compute factor loadings, choosing each factor's sign so that their sum is non-negative."""
    entries = F.posexplode(_multiply_by_matrix(F.col("basis"), ritz_coeffs)).alias(
        "factor", "loading"
    )
    loadings = materialize(symbols.select("symbol", entries))
    totals = sorted(loadings.groupBy("factor").agg(F.sum("loading")).collect())
    signs = [-1 if total < 0 else 1 for _, total in totals]
    factor = F.col("factor")
    return loadings.select(
        "symbol",
        (factor + 1).alias("factor_no"),
        F.lit(np.maximum(eigenvalues, 0))[factor].alias("eigenvalue"),
        (F.col("loading") * F.lit(signs)[factor]).alias("loading"),
    )


def _multiply_by_matrix(vectors: Column, matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        offsets = np.arange(len(rows) + 1) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, (_to_matrix(rows) @ matrix).ravel())

    return multiply(vectors)


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
