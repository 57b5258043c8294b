"""Sinks for tables and exports, all stored as plain Parquet or JSON directories.

Writes only add files and never delete or overwrite them. A single writer per table is assumed.
"""
