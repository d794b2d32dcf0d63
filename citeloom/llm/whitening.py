"""PCA whitening of embeddings using shifted CholeskyQR.

Forming the covariance matrix squares the condition number of the data, so small eigenvalues are
lost to rounding error. The centred rows ``A`` are factored as ``Q R`` instead (Fukaya et al.,
"Shifted Cholesky QR for Computing the QR Factorization of Ill-Conditioned Matrices", 2020). Each
pass solves the rows against the previous triangular factors and accumulates their Gram matrix,
whose Cholesky decomposition gives the next factor. ``Q`` is never materialised, no input rows are
shuffled, and the product of the factors has the singular values and right singular vectors of ``A``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from citeloom.llm import vectors
from citeloom.llm.vectors import Shape
from citeloom.operators.blocks import as_column, as_matrix
from citeloom.storage import create_local_df

_MACHINE_EPSILON = np.finfo(float).eps
# Each shifted pass gains at least four digits, so this many passes reach full double precision.
_MAX_PASSES = 5
# Once all Gram matrix eigenvalues exceed this, the rows can be factored to full precision.
_ORTHONORMALITY_TOLERANCE = 0.5
_COLUMNS_PER_BATCH = 16
_MODEL_SCHEMA = (
    "n long, origin array<double>, offset array<double>, variances array<double>, "
    "axes array<double>"
)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors.

    The rows of ``axes`` are the principal components in descending order of variance, each signed so
    that its largest-magnitude entry is positive. The mean is stored in two parts,
    ``origin + offset``, to preserve precision far from zero. Variances use the divisor ``n``.
    Zero-variance directions cannot be whitened and are dropped.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, embeddings: DataFrame) -> "Whitening":
        """Fit on the ``embedding`` column, including duplicates. Other columns are ignored.

        Vectors are skipped if they are null or empty, contain a null or non-finite component, or do
        not have the most common dimension. Empty or constant input gives no components. Components
        with equal variance get an arbitrary orthonormal basis of their shared subspace.
        """
        finite_df = embeddings.select("embedding").filter(
            vectors.is_finite(col("embedding"))
        )
        n, width = shape = Shape.of(finite_df)
        if not n:
            return cls(0, *np.empty((3, 0)), np.empty((0, 0)))
        valid_df = finite_df.filter(shape.fits())
        origin = _summed(valid_df, width, lambda values: values.sum(axis=0)) / n

        offset, factors = np.zeros(width), []
        while len(factors) < _MAX_PASSES:
            sums, gram = _compute_moments(
                valid_df, width, partial(_orthogonalise, origin, offset, factors)
            )
            if not factors:
                offset = sums / n
                gram = gram - np.outer(sums, sums / n)
            if np.trace(gram) <= 0:
                return cls(n, origin, offset, np.empty(0), np.empty((0, width)))
            converged = (
                bool(factors)
                and np.linalg.eigvalsh(gram)[0] > _ORTHONORMALITY_TOLERANCE
            )
            shift = 0 if converged else 11 * width * (n**0.5 + width) * _MACHINE_EPSILON
            shifted_gram = gram + shift * np.linalg.norm(gram, 2) * np.eye(width)
            factors = [*factors, np.linalg.cholesky(shifted_gram, upper=True)]
            if converged:
                break

        _, singular_values, axes = np.linalg.svd(reduce(np.matmul, reversed(factors)))
        has_variance = (
            singular_values > 16 * width * _MACHINE_EPSILON * singular_values[0]
        )
        axes *= np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
        )
        return cls(
            n,
            origin,
            offset,
            singular_values[has_variance] ** 2 / n,
            axes[has_variance],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Return the rows whose vector is finite and matches the model's dimension."""
        return embeddings.filter(self._is_usable())

    def transform(
        self, embeddings: DataFrame, n_components: int | None = None
    ) -> DataFrame:
        """Add a ``whitened`` column with each vector's leading components, scaled to unit variance.

        All rows and other columns are preserved. ``whitened`` is null for invalid vectors.
        """
        origin, offset = self.origin, self.offset
        scaled_axes = (self.axes.T / np.sqrt(self.variances))[:, :n_components]

        def whiten(column: pa.Array) -> pa.Array:
            is_valid = column.is_valid().to_numpy(zero_copy_only=False)
            centred = as_matrix(column.drop_null(), len(origin)) - origin - offset
            indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            return as_column(centred @ scaled_axes).take(indices)

        vector = when(self._is_usable(), col("embedding"))
        return embeddings.withColumn(
            "whitened", arrow_udf(whiten, "array<double>")(vector)
        )

    def identity_error(
        self, embeddings: DataFrame, n_components: int | None = None
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        On the training data this measures rounding error; on other data, distribution shift.
        """
        if not (width := len(self.variances[:n_components])):
            return 0.0
        whitened = self.transform(
            self.usable(embeddings.select("embedding")), n_components
        )

        def prepend_ones(values: np.ndarray) -> np.ndarray:
            return np.vstack([np.ones(len(values)), values.T])

        sums, gram = _compute_moments(whitened.select("whitened"), width, prepend_ones)
        n, sums = max(sums[0], 1), sums[1:]
        return float(
            np.abs(
                gram[1:, 1:] / n - np.outer(sums / n, sums / n) - np.eye(width)
            ).max()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        row = self.n, self.origin, self.offset, self.variances, self.axes.ravel()
        create_local_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        n, *arrays = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        origin, offset, variances, axes = map(np.array, arrays)
        return cls(
            n, origin, offset, variances, axes.reshape(len(variances), len(origin))
        )

    def _is_usable(self):
        return (
            vectors.is_finite(col("embedding")) & Shape(self.n, len(self.origin)).fits()
        )


def solve_in_place(columns: np.ndarray, factor: np.ndarray) -> None:
    """Solve the triangular system ``Q @ factor = A``, overwriting ``columns`` (``A.T``) with ``Q.T``."""
    if len(factor) > _COLUMNS_PER_BATCH:
        half = len(factor) // 2
        solve_in_place(columns[:half], factor[:half, :half])
        columns[half:] -= factor[:half, half:].T @ columns[:half]
        solve_in_place(columns[half:], factor[half:, half:])
        return
    for j, weights in enumerate(factor.T):
        columns[j] = (columns[j] - weights[:j] @ columns[:j]) / weights[j]


def _orthogonalise(
    origin: np.ndarray,
    offset: np.ndarray,
    factors: list[np.ndarray],
    values: np.ndarray,
) -> np.ndarray:
    columns = np.ascontiguousarray((values - origin - offset).T)
    for factor in factors:
        solve_in_place(columns, factor)
    return columns


def _compute_moments(
    df: DataFrame, width: int, to_columns: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column sums and Gram matrix of the vectors after applying ``to_columns``."""

    def compute_batch_moments(values: np.ndarray) -> np.ndarray:
        columns = to_columns(values)
        return np.vstack([columns.sum(axis=1), np.triu(columns @ columns.T)])

    total = _summed(df, width, compute_batch_moments)
    return total[0], total[1:] + np.triu(total[1:], 1).T


def _summed(df: DataFrame, width: int, batch_func: Callable[[np.ndarray], np.ndarray]):
    """Sum the small arrays that ``batch_func`` returns, within each partition and then globally."""
    zero = batch_func(np.empty((0, width)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_func(as_matrix(batch[0], width).astype(float)) for batch in batches),
            zero,
        )
        yield pa.record_batch(
            {
                "entry": np.flatnonzero(partial_sum),
                "value": partial_sum[partial_sum != 0],
            }
        )

    sums = (
        df.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    total = np.zeros_like(zero)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
