"""Distributed ridge regression on two categorical factors, without collecting the coefficient vector."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyflow.operators.joins import (
    broadcast_if_fits,
    null_safe_join,
    measure_broadcast_size,
)
from tallyflow.workspace import checkpoint

_RELATIVE_RESIDUAL = 1e-11
_MAX_ITERATIONS = 1_000


def fit_additive_effects(
    cells: DataFrame, many: str, few: str, penalty: float
) -> DataFrame:
    """Add an `effect` column with the summed effects of each cell's two factor levels. Levels may be null.

    `cells` has one row per pair of levels, with the observation count `n` and the sum of centred targets
    `total`. The effects minimise the squared error with L2 regularisation of strength `penalty`.

    Given the effects of the low-cardinality factor `few`, those of the high-cardinality factor `many` have a
    closed form. The reduced system is solved by conjugate gradients, with one pass over the cells per iteration.
    Cells are partitioned by `many` only once; even a hot level has at most one cell per level of `few`.
    """
    partitioned_cells = (
        checkpoint(cells).repartition(many).sortWithinPartitions(many).persist()
    )
    try:
        return checkpoint(
            _RidgeSolver(partitioned_cells, many, few, penalty).fitted_cells()
        )
    finally:
        partitioned_cells.unpersist()


@dataclass(frozen=True)
class _RidgeSolver:
    """Preconditioned conjugate gradient solver. Vectors are DataFrame columns, with one row per level of `few`.

    Names follow the standard notation: `x` is the solution, `r` the residual, `p` the search direction, and `q`
    the product of the system matrix and `p`. `scale` is the diagonal preconditioner.
    """

    cells: DataFrame
    many: str
    few: str
    penalty: float

    def fitted_cells(self) -> DataFrame:
        initial_residuals = self._left_over(self.cells, col("total"))
        vectors = checkpoint(
            initial_residuals.selectExpr(
                self.few, "0D AS x", "left AS r", "left / scale AS p"
            )
        )
        _, size_bytes = measure_broadcast_size(vectors)
        tolerance = None
        for _ in range(_MAX_ITERATIONS):
            vectors, rr, next_rr = self._step(self._cells_with(vectors, size_bytes))
            tolerance = tolerance or rr * _RELATIVE_RESIDUAL**2
            if next_rr <= tolerance:
                effect = col("x") + self._effect_of_many(
                    col("total") - col("n") * col("x")
                )
                return self._cells_with(vectors, size_bytes).select(
                    *self.cells.columns, effect.alias("effect")
                )
        raise RuntimeError(
            f"The effects did not converge in {_MAX_ITERATIONS} iterations"
        )

    def _step(self, cells: DataFrame) -> tuple[DataFrame, float, float]:
        """Run one iteration and return the updated vectors and the squared residual norm before and after."""
        matvec_df = self._left_over(cells, col("n") * col("p"), "x", "r", "p")
        vectors = checkpoint(
            matvec_df.withColumn("q", col("left") + self.penalty * col("p"))
        )
        dot_products = (
            "sum(r * r / scale)",
            "sum(p * q)",
            "sum(r * q / scale)",
            "sum(q * q / scale)",
        )
        rr, pq, rq, qq = vectors.selectExpr(*dot_products).first()
        if not rr:
            return vectors.select(self.few, "x"), 0.0, 0.0
        alpha = rr / pq
        next_rr = rr - 2 * alpha * rq + alpha**2 * qq
        updated_df = vectors.withColumns(
            {"x": col("x") + alpha * col("p"), "r": col("r") - alpha * col("q")}
        )
        direction = col("r") / col("scale") + next_rr / rr * col("p")
        return updated_df.select(self.few, "x", "r", direction.alias("p")), rr, next_rr

    def _cells_with(self, vectors: DataFrame, size_bytes: int) -> DataFrame:
        return null_safe_join(
            self.cells, broadcast_if_fits(vectors, size_bytes), [self.few]
        )

    def _effect_of_many(self, residual: Column) -> Column:
        level_window = Window.partitionBy(self.many)
        return F.sum(residual).over(level_window) / (
            F.sum("n").over(level_window) + self.penalty
        )

    def _left_over(
        self, cells: DataFrame, residual: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Subtract the fitted contribution of `many` from `residual`, then sum per level of `few` as `left`."""
        cells = cells.withColumn(
            "left", residual - col("n") * self._effect_of_many(residual)
        )
        scale = (F.sum("n") + self.penalty).alias("scale")
        return cells.groupBy(self.few, *passthrough_cols).agg(
            F.sum("left").alias("left"), scale
        )
