"""Structured Streaming jobs. Each run processes the input that has arrived since the last run, then stops.

Readings and orders can arrive days late or be redelivered, and all must be counted exactly once, so no job
uses a watermark. Jobs with one row of state per lane or hub use Spark's state store. Jobs that
must track every row use a table partitioned by day, and each micro-batch reads only the
affected partitions. In both cases, replaying a micro-batch after an interruption is idempotent.
"""
