"""Feature definitions and encoding for the order line models.

Every feature is a low-cardinality categorical factor. Lines with identical factor levels are aggregated into
one weighted cell, so training makes a single pass over the lines and then iterates on the cells only.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.scaling import checkpoint_measured, collect_bounded
from latelane.schemas import ORDERED_AT, PROMISED_DAYS

MAX_TERMS = 250_000
# Upper bound on a cell's weight, as a multiple of the mean cell size.
_MOST_TRUSTED_CELLS = 20


def bucketise_sql(column: str, *lower_bounds: int) -> str:
    """Build SQL that assigns a number to a bucket, given each bucket's inclusive lower bound."""
    when_clauses = " ".join(
        f"WHEN {column} >= {bound} THEN 'from {bound}'"
        for bound in reversed(lower_bounds)
    )
    return f"CASE {when_clauses} WHEN {column} < {lower_bounds[0]} THEN 'below {lower_bounds[0]}' END"


# Factors available at order time, defined as SQL strings so that they can be serialised with a model.
ORDER_FACTORS = {
    "shipping_mode": "shipping_mode",
    "order_region": "order_region",
    "market": "market",
    "category_name": "category_name",
    "promised_days": bucketise_sql(PROMISED_DAYS, 0, 1, 2, 3, 4, 5, 7, 10, 14, 18, 28),
    "order_size": bucketise_sql("order_item_quantity", 2, 4, 6, 10),
    "order_month": f"monthname({ORDERED_AT})",
    "ordered_on_weekend": f"weekday({ORDERED_AT}) >= 5",
}
WEATHER_FACTORS = {
    "weather_condition": "weather_condition",
    "precipitation_mm": bucketise_sql("precipitation_mm", 1, 5, 15),
    "temp_mean_c": bucketise_sql("temp_mean_c", 0, 10, 25),
}


def term_sql(name: str, expr: str) -> str:
    """Build SQL for a factor's term: the string `factor=value`, or just the name if the value is null."""
    return f"concat_ws('=', '{name}', CAST({expr} AS STRING))"


def terms_sql(factors: Mapping[str, str]) -> str:
    """Build SQL for the array of a line's terms, one per factor."""
    return f"array({', '.join(term_sql(name, expr) for name, expr in factors.items())})"


def factor_columns(factors: Mapping[str, str]) -> list[Column]:
    """Return each factor's expression as a column aliased to the factor name."""
    return [F.expr(expr).alias(name) for name, expr in factors.items()]


def identity_factors(names: Iterable[str]) -> dict[str, str]:
    """Return factors that read existing columns of the same name."""
    return {name: name for name in names}


@dataclass(frozen=True)
class TrainingCells:
    """Training data grouped by `terms` into `cells`, each with a line count (`lines`) and a summed `target`."""

    factors: Mapping[str, str]
    cells: DataFrame
    lines_per_term: Mapping[str, int]
    cell_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        factors: Mapping[str, str],
        target: Column,
        lines: Column | None = None,
    ) -> TrainingCells:
        """Aggregate `df` into cells. Each row counts as one line unless `lines` gives its line count."""
        cells, metrics = checkpoint_measured(
            df.groupBy(*factor_columns(factors))
            .agg(
                (F.count("*") if lines is None else F.sum(lines)).alias("lines"),
                F.sum(target).alias("target"),
            )
            .select(
                F.expr(terms_sql(identity_factors(factors))).alias("terms"),
                "lines",
                "target",
            ),
            cells=F.count("*"),
        )
        term_counts = (
            cells.select(F.explode("terms").alias("term"), "lines")
            .groupBy("term")
            .sum("lines")
        )
        return cls(
            factors,
            cells,
            dict(sorted(collect_bounded(term_counts, MAX_TERMS, "factor values"))),
            metrics["cells"],
        )

    @property
    def lines(self) -> int:
        return sum(self.lines_per_term.values()) // len(self.factors)

    def trusted_lines(self) -> Column:
        """Return each cell's effective sample size: close to its line count unless the cell is very large.

        A cell far larger than the others mostly holds duplicates, which add no information about its region or category.
        """
        max_weight = _MOST_TRUSTED_CELLS * self.lines / max(self.cell_count, 1)
        return F.col("lines") * max_weight / (F.col("lines") + max_weight)
