"""End-to-end jobs that compose operators, write output tables and report run metrics.

Every job can be rerun after an interruption. Rejected rows are written to a table alongside its output.
"""
