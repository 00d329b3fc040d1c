"""Readers and writers for input tables, CSV files, stored outputs, the warehouse and relational databases."""
