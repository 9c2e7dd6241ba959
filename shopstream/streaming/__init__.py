"""Structured Streaming jobs built on the batch operators.

State that one micro-batch hands to the next (ban lists, running totals,
rankings, seen users) is kept in Parquet tables under a state folder, each
written with the micro-batch id as a partition.  A micro-batch only reads
state of earlier ids and overwrites its own partitions, so a micro-batch that
is run again after a failure writes the same rows again instead of adding to
them.
"""
