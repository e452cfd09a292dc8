"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.  The
run time ``as_of`` defaults to :data:`starforge.EXTRACT_CUTOFF`.
"""
