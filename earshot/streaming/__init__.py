"""Structured Streaming jobs that update tables incrementally.

Each job processes, in micro-batches, the Parquet files added to its ``inbox`` since its last run with the
same ``output_dir``, then stops and returns the table. Without an inbox it backfills by
replaying the archived table in ``data_dir``. Jobs can be safely interrupted and restarted at any point.
"""
