"""Reusable column expressions that define the business logic shared by all jobs."""
