"""PCA whitening of embeddings: rotate them to decorrelate their components, and scale each to unit variance.

Fitting takes one pass for the mean and another for the scatter matrix. Each task produces one partial matrix,
and these are summed row by row in a shuffle. Only the sum, whose size depends solely on the vector width,
is collected to the driver and factorised. The vectors themselves are never shuffled.

Moments are mergeable, so a saved model can be updated incrementally without rereading the old vectors.

A vector is valid if it has the fitted width and no null or non-finite elements.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, max_by, size, struct

from tallyflow.llm.batches import map_arrays, map_groups, map_partitions
from tallyflow.llm.kernels.eigen import principal_axes
from tallyflow.llm.kernels.ragged import flatten_lists, lengths_to_offsets, to_lists

# Cap the tasks per core, so the number of partial matrices scales with cluster size rather than data size.
_TASKS_PER_CORE = 4
_MATRIX_SCHEMA = "row long, entries array<double>"
_STORAGE_SCHEMA = f"part string, {_MATRIX_SCHEMA}"


@dataclass(frozen=True)
class Moments:
    """The `count` of valid vectors, their per-dimension `sums`, and their `scatter` matrix around the mean."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalised by `count`)."""
        return self.scatter / max(self.count, 1)

    def identity_error(self) -> float:
        """Return the whitening error: the maximum absolute difference between the covariance and identity matrices."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors, which must have the same width (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"The vectors differ in width: {len(self.sums)} and {len(other.sums)}"
            )
        count = self.count + other.count
        scatter = self.scatter + other.scatter
        mean_delta = other.mean - self.mean
        # The two means of a constant dimension may differ by rounding error, which must not count as variance.
        mean_delta[
            (scatter.diagonal() == 0)
            & (np.abs(mean_delta) <= 1e-12 * np.abs(self.mean))
        ] = 0
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return Moments(count, self.sums + other.sums, scatter + between_scatter)


@dataclass(frozen=True)
class Whitening:
    """A model fitted to `moments`: unit covariance eigenvectors as rows of `components`, by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Build a model from `moments`, keeping the top `components` principal components (all by default)."""
        _check_components(components)
        eigenvalues, eigenvectors = principal_axes(moments.scatter)
        return cls(
            moments,
            eigenvalues[:components] / max(moments.count, 1),
            eigenvectors[:components],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`. The round trip is bit-exact."""
        table = (
            spark.read.schema(_STORAGE_SCHEMA).parquet(path).toArrow().sort_by("row")
        )

        def read_part(name: str) -> np.ndarray:
            return pc.list_flatten(
                table.filter(pc.field("part") == name)["entries"]
            ).to_numpy()

        (count,), sums, variances = (
            read_part("count"),
            read_part("sums"),
            read_part("variances"),
        )
        moments = Moments(
            int(count), sums, read_part("scatter").reshape(len(sums), len(sums))
        )
        return cls(
            moments,
            variances,
            read_part("components").reshape(len(variances), len(sums)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later vectors, such as search queries, get the same transform."""
        parts = {
            **vars(self.moments),
            "variances": self.variances,
            "components": self.components,
        }
        rows = [
            {"part": name, "row": row_index, "entries": entries}
            for name, values in parts.items()
            for row_index, entries in enumerate(np.atleast_2d(values).astype(float))
        ]
        spark.createDataFrame(
            pa.Table.from_pylist(rows), _STORAGE_SCHEMA
        ).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance of all dimensions."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(
        self, rows: DataFrame, vector: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Add or replace `output` with the centred vector's projection onto each component, in standard deviations.

        Invalid vectors produce null. All rows, including duplicates, and all other columns are preserved.
        """
        return _apply_affine_transform(
            rows,
            vector,
            output,
            self.moments.mean,
            self.components.T / np.sqrt(self.variances),
            0,
        )

    def restore(
        self, rows: DataFrame, vector: str = "whitened", output: str = "restored"
    ) -> DataFrame:
        """Invert `apply`, with the same null handling. Information outside the retained components is lost."""
        weights = np.sqrt(self.variances)[:, None] * self.components
        return _apply_affine_transform(
            rows, vector, output, 0, weights, self.moments.mean
        )

    def extended(
        self, rows: DataFrame, components: int | None = None, vector: str = "embedding"
    ) -> "Whitening":
        """Return a model incrementally updated with the valid vectors in `rows`. Only the new vectors are read.

        The components change, so previously whitened vectors must be whitened again to be comparable.
        """
        _check_components(components)
        width = len(self.moments.sums) if self.moments.count else None
        return Whitening.of(
            self.moments + compute_vector_moments(rows, vector, width), components
        )


def fit_whitening(
    rows: DataFrame,
    components: int | None = None,
    vector: str = "embedding",
    width: int | None = None,
) -> Whitening:
    """Fit a model to all valid vectors, keeping the top `components` principal components (all by default).

    Zero-variance directions cannot be whitened, so the number of components is capped at the rank of the covariance
    matrix: zero for empty input or identical vectors. Repeated eigenvalues get an arbitrary orthogonal basis of
    their eigenspace. See `compute_vector_moments` for which rows are included.
    """
    _check_components(components)
    return Whitening.of(compute_vector_moments(rows, vector, width), components)


def compute_vector_moments(
    rows: DataFrame, vector: str = "embedding", width: int | None = None
) -> Moments:
    """Compute the moments of all valid vectors, including duplicates. Vectors are centred before multiplication.

    `width` defaults to the most common length among otherwise valid vectors, with ties going to the greater
    length. Raises `OverflowError` if elements are so large that their squares overflow.
    """
    vectors = rows.select(_as_doubles(vector).alias("vector"))
    width = _infer_width(vectors) if width is None else width
    (totals,) = _sum_batch_matrices(
        vectors, width, lambda matrix: np.append(len(matrix), matrix.sum(axis=0))[None]
    )
    count, sums = int(totals[0]), totals[1:]
    mean = sums / max(count, 1)

    def compute_scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    # Correct for rounding error in the mean, which would give a constant dimension nonzero variance.
    residual_sums, scatter = np.split(
        _sum_batch_matrices(vectors, width, compute_scatter), [1]
    )
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "The vectors' squares do not fit double precision; scale them down first"
        )
    corrected = scatter - residual_sums.T @ residual_sums / max(count, 1)
    has_variance = corrected.diagonal() > 1e-9 * scatter.diagonal()
    return Moments(count, sums, corrected * np.outer(has_variance, has_variance))


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    return coalesce(
        forall(vector, lambda entry: F.abs(entry) < float("inf")), lit(False)
    )


def _check_components(components: int | None) -> None:
    if components is not None and components < 1:
        raise ValueError(f"At least one component is needed, not {components}")


def _apply_affine_transform(
    rows: DataFrame,
    vector: str,
    output: str,
    centre: np.ndarray | int,
    weights: np.ndarray,
    bias: np.ndarray | int,
) -> DataFrame:
    """Set `output` to `(vector - centre) @ weights + bias`, or to null where the vector is invalid."""
    broadcast_params = rows.sparkSession.sparkContext.broadcast((centre, weights, bias))

    def transform(vectors: pa.Array) -> pa.Array:
        centre, weights, bias = broadcast_params.value
        matrix, is_valid = _filter_valid_vectors(vectors, len(weights))
        offsets = pa.array(lengths_to_offsets(is_valid * weights.shape[1]), pa.int32())
        entries = ((matrix - centre) @ weights + bias).ravel()
        return pa.ListArray.from_arrays(offsets, entries, mask=pa.array(~is_valid))

    return rows.withColumn(
        output, map_arrays(transform, "array<double>", _as_doubles(vector))
    )


def _as_doubles(vector: str) -> Column:
    return col(vector).cast("array<double>")


def _infer_width(vectors: DataFrame) -> int:
    width_counts = (
        vectors.filter(is_finite_vector(col("vector")))
        .groupBy(size("vector").alias("width"))
        .count()
    )
    return (
        width_counts.filter("width > 0")
        .agg(max_by("width", struct("count", "width")))
        .first()[0]
        or 0
    )


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as the rows of a matrix, and a boolean validity mask over the input."""
    entries, offsets = flatten_lists(vectors)
    is_valid = (np.diff(offsets) == width) & vectors.is_valid().to_numpy(
        zero_copy_only=False
    )
    matrix = entries.to_numpy(zero_copy_only=False)[
        is_valid.repeat(np.diff(offsets))
    ].reshape(is_valid.sum(), width)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[np.flatnonzero(is_valid)[~is_finite]] = False
    return matrix[is_finite], is_valid


def _sum_batch_matrices(
    vectors: DataFrame, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to the valid vectors of each batch and sum the resulting matrices."""
    shape = batch_fn(np.zeros((0, width))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(_filter_valid_vectors(batch["vector"], width)[0])
        yield [
            np.arange(shape[0]),
            to_lists(total.ravel(), np.arange(shape[0] + 1) * shape[1]),
        ]

    def merge_partial_sums(
        row_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        parts = (
            batch["entries"].flatten().to_numpy().reshape(len(batch), shape[1])
            for batch in batches
        )
        yield [[row_index], [sum(part.sum(axis=0) for part in parts)]]

    num_partitions = (
        _TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = map_partitions(
        vectors.coalesce(num_partitions), sum_partition, _MATRIX_SCHEMA
    )
    merged = map_groups(
        partial_sums, "row", merge_partial_sums, _MATRIX_SCHEMA
    ).toArrow()
    total = np.zeros(shape)
    for row_index, entries in zip(
        merged["row"].to_numpy(), merged["entries"].to_numpy()
    ):
        total[row_index] = entries
    return total
