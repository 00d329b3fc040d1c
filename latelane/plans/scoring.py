"""Separate training and scoring jobs that share only a saved model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.models import classifier
from latelane.models.additive import AdditiveModel
from latelane.plans.result import JobResult, finish_job
from latelane.sources.tables import Table


def train_and_save(shipments: DataFrame, out_dir: str) -> str:
    """Train a lateness model, save it with its feature preprocessing as a new version, and return its path."""
    path = (
        f"{out_dir}/lateness_models/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%fZ}.json"
    )
    classifier.train(shipments).save(shipments.sparkSession, path)
    return path


def score_lines(model_path: str, order_lines: DataFrame, out_dir: str) -> JobResult:
    """Overwrite `scored_lines` with the saved model's late probability for each upcoming order line."""
    model = AdditiveModel.load(order_lines.sparkSession, model_path)
    scored_df = classifier.score(model, order_lines).select(
        "line_id", "shipping_mode", "late_probability"
    )
    output_table = Table(
        order_lines.sparkSession, f"{out_dir}/scored_lines", scored_df.schema
    )
    write_metrics = output_table.replace(
        scored_df, mean_probability=F.avg("late_probability")
    )
    return finish_job(
        "score lines", output_table.read(), **write_metrics, model=model_path
    )
