"""Structured Streaming jobs that ingest Parquet files from landing folders.

Each ``start_*`` function returns the running query. By default it processes the available files and
stops; pass a :class:`.files.TriggerConfig` with an interval to keep it running. Checkpoints are
stored alongside the output, so a restarted job resumes, and replaying a batch is idempotent.
"""
