"""Time-based holdout evaluation against a baseline that predicts each shipping mode's mean."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions.calendar import ordered_before
from latelane.functions.lateness import has_day_counts
from latelane.operators.reports import tally
from latelane.scaling import as_lookup

# Number of equal-width probability bins used to approximate the ROC curve.
_ROC_STEPS = 10_000


@dataclass(frozen=True)
class HoldoutResult:
    """Test set predictions and the evaluation metrics for `model` and `baseline`."""

    predictions: DataFrame
    model: dict[str, float | None]
    baseline: dict[str, float | None]


def split_by_order_time(
    shipments: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split lines with an order date and a known outcome into training (before `cutoff`) and test sets."""
    labelled_df = shipments.filter(has_day_counts())
    return labelled_df.filter(ordered_before(cutoff)), labelled_df.filter(
        ~ordered_before(cutoff)
    )


@dataclass(frozen=True)
class ModeMeans:
    """Means of named targets over training lines, per shipping mode and overall."""

    per_mode: DataFrame
    overall: dict[str, float | None]

    @classmethod
    def of(cls, training: DataFrame, **targets: Column) -> ModeMeans:
        mean_exprs = (F.avg(target).alias(name) for name, target in targets.items())
        mode_means = as_lookup(
            training.groupBy("shipping_mode").agg(
                F.count("*").alias("lines"), *mean_exprs
            )
        )
        overall = mode_means.agg(
            *(
                (F.sum(F.col(name) * F.col("lines")) / F.sum("lines")).alias(name)
                for name in targets
            )
        )
        return cls(mode_means.drop("lines"), overall.first().asDict())

    def attach(self, lines: DataFrame) -> DataFrame:
        """Join the per-mode means onto `lines`, falling back to the overall means for null or unseen modes."""
        joined = lines.join(self.per_mode, "shipping_mode", "left")
        return joined.withColumns(
            {name: F.coalesce(name, F.lit(mean)) for name, mean in self.overall.items()}
        )


def evaluate_probabilities(
    predictions: DataFrame, *columns: str
) -> list[dict[str, float | None]]:
    """Compute `test_rows`, `auc` and `brier` (mean squared error) for each lateness probability column.

    `predictions` may hold individual lines or aggregated counts. A fixed-size histogram avoids a global sort.
    """
    late = F.col("late_shipments")
    probability = F.col("probability")
    on_time = F.col("total_shipments") - late
    bins = (
        tally(predictions, *columns)
        .select("*", F.posexplode(F.array(*columns)).alias("column", "probability"))
        .groupBy("column", F.floor(probability * _ROC_STEPS))
        .agg(
            F.sum(late),
            F.sum(on_time),
            F.sum(late * (1 - probability) ** 2 + on_time * probability**2),
        )
        .collect()
    )
    histograms = np.zeros((len(columns), _ROC_STEPS + 1, 3))
    for column_index, bin_index, *sums in bins:
        histograms[column_index, bin_index] = sums
    return [_compute_metrics(*histogram.T) for histogram in histograms]


def _compute_metrics(
    late: np.ndarray, on_time: np.ndarray, squared_error: np.ndarray
) -> dict[str, float | None]:
    num_lines = late.sum() + on_time.sum()
    num_pairs = late.sum() * on_time.sum()
    concordant_pairs = late @ (on_time.cumsum() - on_time / 2)
    return {
        "test_rows": int(num_lines),
        "auc": float(concordant_pairs / num_pairs) if num_pairs else None,
        "brier": float(squared_error.sum() / num_lines) if num_lines else None,
    }
