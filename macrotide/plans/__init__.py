"""Analyses, organized by subject area.

Each analysis has a DataFrame transformation and a report: a function of ``(spark, data_dir)`` that
runs it on the raw tables in a data directory. Each subject's ``sql`` module provides equivalent
DuckDB queries, which the tests use as reference implementations.
"""
