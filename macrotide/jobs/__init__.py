"""Batch jobs that create, populate and update the stored tables."""
