"""Additive models with one coefficient per factor level, fitted by Newton's method.

Every observed level gets its own coefficient, regardless of cardinality. Each iteration makes one pass over the
training cells to aggregate the gradient and the Hessian entries of co-occurring levels. MLlib's Newton solver is
limited to 4,096 features, and its gradient solver needs hundreds of passes when some levels are very rare.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.models.features import TrainingCells, term_sql
from latelane.scaling import checkpoint, collect_columns
from latelane.sources.filesystem import FileSystem

MAX_VALUE_PAIRS = 10_000_000
# Newton's method converges quadratically, so the coefficients have converged after a step this small.
_TOLERANCE = 0.02
_MAX_STEPS = 100
_MAX_STEP_SIZE = 1.5


@dataclass(frozen=True)
class AdditiveModel:
    """A model that sums `intercept` and one coefficient per factor, interpreted as log odds if `logistic`.

    `factors` maps names to SQL expressions, so the model computes its own features. Unseen levels contribute 0.
    """

    factors: Mapping[str, str]
    logistic: bool
    intercept: float
    effects: Mapping[str, float]

    def predict(self, lines: DataFrame, output_col: str) -> DataFrame:
        """Add a non-null prediction for each line as `output_col`."""
        terms = {
            f"effect_of_{name}": F.expr(term_sql(name, expr))
            for name, expr in self.factors.items()
        }
        linear_predictor = sum(map(F.zeroifnull, terms), F.lit(self.intercept))
        joined = _join_term_values(
            lines,
            terms,
            list(self.effects),
            pa.array(self.effects.values(), pa.float64()),
        )
        return joined.select(
            *lines.columns,
            _inverse_link(linear_predictor, self.logistic).alias(output_col),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))


class AdditiveFit:
    """Fits an additive model to the mean target of each training cell. All coefficients start at 0."""

    def __init__(self, training: TrainingCells, logistic: bool):
        self._factors = dict(training.factors)
        self._logistic = logistic
        self._terms = list(training.lines_per_term)
        # Encode each factor level as its coefficient index. Index 0 is reserved for the intercept.
        terms = {
            name: F.col("terms")[position]
            for position, name in enumerate(self._factors)
        }
        term_indices = pa.array(range(1, len(self._terms) + 1), pa.int32())
        self._cells = checkpoint(
            _join_term_values(training.cells, terms, self._terms, term_indices).drop(
                "terms"
            )
        )
        self._effects = np.zeros(len(self._terms) + 1)

    def model(self) -> AdditiveModel:
        intercept, *effects = self._effects.tolist()
        return AdditiveModel(
            self._factors, self._logistic, intercept, dict(zip(self._terms, effects))
        )

    def adjust(
        self,
        weight: Column,
        penalty: float,
        intercept_penalty: float,
        only: Sequence[str] | None = None,
    ) -> AdditiveFit:
        """Minimise the loss, weighting each cell by `weight`, plus `penalty / 2` times the squared coefficient changes.

        Updates the intercept and the coefficients of the factors in `only` (all factors by default).
        """
        initial_effects = self._effects.copy()
        ridge = np.array([intercept_penalty, *[penalty] * len(self._terms)])
        for _ in range(_MAX_STEPS):
            gradient, hessian = self._derivatives(weight, only or list(self._factors))
            step = _solve_conjugate_gradient(
                *hessian, ridge, gradient + ridge * (self._effects - initial_effects)
            )
            step_size = np.abs(step).max() if self._logistic else 0.0
            self._effects -= step / max(step_size / _MAX_STEP_SIZE, 1.0)
            if step_size < _TOLERANCE:
                return self
        raise ArithmeticError(f"The effects did not settle within {_MAX_STEPS} steps.")

    def _derivatives(
        self, weight: Column, active_factors: Sequence[str]
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Compute the gradient of the loss and its sparse Hessian as (rows, columns, values)."""
        effects = json_literal(self._effects.tolist(), "array<double>")
        expected = F.col("expected")
        linear_predictor = sum(
            (effects[F.col(name)] for name in self._factors), effects[0]
        )
        sums = _sum_per_pair(
            self._cells.withColumn(
                "expected", _inverse_link(linear_predictor, self._logistic)
            )
            .withColumn("slope", weight * (expected - F.col("target") / F.col("lines")))
            .withColumn(
                "bend", weight * (expected * (1 - expected) if self._logistic else 1.0)
            ),
            active_factors,
        )
        collected = collect_columns(
            sums, MAX_VALUE_PAIRS, "pairs of factor values that occur together"
        )
        pair_keys, grad_sums, hess_sums = (
            values.to_numpy() for values in collected.columns
        )
        row, column = np.divmod(pair_keys, 1 << 32)
        on_diag, off_diag = row == column, row != column
        # Every cell has exactly one level per factor, so the intercept's entries can be derived from the diagonal.
        gradient = np.zeros(len(self._effects))
        intercept_indices = np.zeros(on_diag.sum(), np.int64)
        gradient[row[on_diag]], gradient[0] = grad_sums[on_diag], grad_sums[
            on_diag
        ].sum() / len(active_factors)
        return gradient, (
            np.concatenate(
                [row, column[off_diag], row[on_diag], intercept_indices, [0]]
            ),
            np.concatenate(
                [column, row[off_diag], intercept_indices, row[on_diag], [0]]
            ),
            np.concatenate(
                [
                    hess_sums,
                    hess_sums[off_diag],
                    hess_sums[on_diag],
                    hess_sums[on_diag],
                    [hess_sums[on_diag].sum() / len(active_factors)],
                ]
            ),
        )


def _sum_per_pair(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Sum the gradient (`slope`) and Hessian (`bend`) contributions per `pair` of coefficient indices.

    `pair` packs the first index into its upper 32 bits. A cell contributes to dozens of pairs, so each batch
    is pre-aggregated in NumPy before the pairs are emitted as rows.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grad, hess, *term_indices = (values.to_numpy() for values in batch.columns)
            sums = []
            for first, second in combinations_with_replacement(term_indices, 2):
                group_ids, pair_keys = pd.factorize(
                    (first.astype(np.int64) << 32) + second
                )
                sums.append(
                    (
                        pair_keys,
                        np.bincount(group_ids, grad),
                        np.bincount(group_ids, hess),
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*sums))), ["pair", "slope", "bend"]
            )

    partial_sums = cells.select("slope", "bend", *factors).mapInArrow(
        sum_batches, "pair long, slope double, bend double"
    )
    return partial_sums.groupBy("pair").sum("slope", "bend")


def _solve_conjugate_gradient(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    ridge: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Solve a sparse positive definite system with `ridge` added to its diagonal, by preconditioned conjugate gradients."""
    diagonal = np.bincount(row, value * (row == column), len(target)) + ridge
    solution = np.zeros(len(target))
    residual = target
    direction = target / diagonal
    error = initial_error = residual @ direction
    for _ in range(100 + 10 * len(target)):
        if error <= 1e-20 * initial_error:
            break
        matvec = (
            np.bincount(row, value * direction[column], len(target)) + ridge * direction
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _join_term_values(
    rows: DataFrame,
    join_keys: Mapping[str, Column],
    terms: Sequence[str],
    values: pa.Array,
) -> DataFrame:
    """Add a column per entry in `join_keys` with its term's value. The broadcast lookup has at most `MAX_TERMS` rows."""
    lookup_df = rows.sparkSession.createDataFrame(
        pa.table({"term": pa.array(terms, pa.string()), "value": values})
    )
    for name, join_key in join_keys.items():
        rows = rows.join(
            F.broadcast(lookup_df.toDF("term", name)), join_key == F.col("term"), "left"
        ).drop("term")
    return rows


def _inverse_link(linear_predictor: Column, logistic: bool) -> Column:
    return 1 / (1 + F.exp(-linear_predictor)) if logistic else linear_predictor
