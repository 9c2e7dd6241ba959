"""Analyses as functions from DataFrames (and parameters) to DataFrames.

Operators do no I/O and never collect data; jobs in :mod:`shopstream.plans`
and :mod:`shopstream.streaming` wire them to sources and sinks.
"""
