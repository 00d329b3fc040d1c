"""Predict an order line's delay in days as its shipping mode's mean plus a ridge regression on the residuals.

Delays are long-tailed, so a few lost parcels could inflate the estimate for their region or category by
chance. Outliers are not clipped or dropped; instead, the ridge penalty grows with the residual variance.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.functions.lateness import delay, has_day_counts
from latelane.models.additive import AdditiveFit, AdditiveModel
from latelane.models.evaluation import HoldoutResult, ModeMeans, split_by_order_time
from latelane.models.features import ORDER_FACTORS, TrainingCells

log = logging.getLogger(__name__)

# Prior standard deviation of a factor level's effect, in days.
TYPICAL_EFFECT_DAYS = 0.1


@dataclass(frozen=True)
class DelayModel:
    means: ModeMeans
    corrections: AdditiveModel

    @classmethod
    def train(cls, shipments: DataFrame) -> DelayModel:
        """Train on all lines with a known outcome."""
        labelled_df = shipments.filter(has_day_counts())
        means = ModeMeans.of(labelled_df, mode_delay=delay())
        lines = means.attach(labelled_df)
        residual = delay() - F.col("mode_delay")
        variance = lines.agg(F.avg(residual**2)).first()[0] or 1.0
        training = TrainingCells.of(lines, ORDER_FACTORS, residual)
        penalty = variance / TYPICAL_EFFECT_DAYS**2
        fit = AdditiveFit(training, logistic=False).adjust(
            training.trusted_lines(), penalty, intercept_penalty=penalty
        )
        return cls(means, fit.model())

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add `mode_delay`, the mean delay of each line's shipping mode, and a non-negative `predicted_delay`."""
        predicted = F.greatest(
            F.col("mode_delay") + F.col("correction"), F.lit(0.0)
        ).alias("predicted_delay")
        corrected = self.corrections.predict(self.means.attach(lines), "correction")
        return corrected.select(*lines.columns, "mode_delay", predicted)


def holdout(shipments: DataFrame, cutoff: date) -> HoldoutResult:
    """Train on the orders before `cutoff` and evaluate on the later ones."""
    training, test = split_by_order_time(shipments, cutoff)
    predictions = DelayModel.train(training).predict(test)
    rmse_exprs = [
        F.sqrt(F.avg((F.col(column) - delay()) ** 2))
        for column in ("predicted_delay", "mode_delay")
    ]
    model_rmse, baseline_rmse = predictions.agg(*rmse_exprs).first()
    log.info(
        "Root mean squared error on later orders: %s days; baseline: %s.",
        model_rmse,
        baseline_rmse,
    )
    return HoldoutResult(predictions, {"rmse": model_rmse}, {"rmse": baseline_rmse})
