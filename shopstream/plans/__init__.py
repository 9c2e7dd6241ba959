"""Runnable jobs: each reads the input tables under a folder, applies the
operators with their default parameters and returns (or stores) the result.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
table (``<root>/<table>.parquet``); keyword parameters override the defaults.
"""
