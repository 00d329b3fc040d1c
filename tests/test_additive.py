"""Tests for the aggregations used in the additive model's Newton steps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from latelane import scaling
from latelane.models import additive
from latelane.models.features import TrainingCells
from tests.support import get_operator_row_counts


def test_newton_step_is_exact_without_exploding_feature_pairs_per_cell(
    spark, monkeypatch
):
    generated_row_counts = []

    def collect_columns_spy(sums_df, *limits):
        columns = scaling.collect_columns(sums_df, *limits)
        sums_df.collect()
        generated_row_counts.extend(
            get_operator_row_counts(sums_df, "Generate")
            + get_operator_row_counts(sums_df, "MapInArrow", "pythonNumRowsReceived")
        )
        return columns

    monkeypatch.setattr(additive, "collect_columns", collect_columns_spy)
    ids = np.arange(5**6)
    factors = {
        f"digit_{position}": f"id div {5**position} % 5" for position in range(6)
    }
    training = TrainingCells.of(spark.range(len(ids)), factors, F.sqrt("id"))
    model = (
        additive.AdditiveFit(training, logistic=False)
        .adjust(F.col("lines"), 3.0, 3.0)
        .model()
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(ids)),
            *(np.eye(5)[ids // 5**position % 5] for position in range(6)),
        ]
    )
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + 3 * np.eye(31), design_matrix.T @ np.sqrt(ids)
    )
    assert [model.intercept, *model.effects.values()] == pytest.approx(
        expected, abs=1e-5
    )
    assert 0 < sum(generated_row_counts) < len(ids)
