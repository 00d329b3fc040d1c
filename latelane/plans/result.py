"""Job results and metrics logging."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output, read back from storage, and its metrics."""

    output: DataFrame
    figures: dict[str, Any]


def finish_job(job_name: str, output_df: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return JobResult(output_df, metrics)
