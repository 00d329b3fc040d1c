"""Late-delivery analytics on Spark: analyse and predict shipment delays."""

__version__ = "0.1.0"
