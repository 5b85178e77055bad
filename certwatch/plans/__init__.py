"""Whole jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``
(endpoints, handshakes, observations, audit_results). Jobs that store tables
write them under the session's ``spark.checkpoint.dir``.
"""
