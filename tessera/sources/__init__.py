"""Typed readers of the raw tables and writers of job outputs."""
