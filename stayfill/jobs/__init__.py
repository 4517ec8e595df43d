"""Batch jobs. Each takes DataFrames, writes to named subdirectories of an output directory, and returns its result.

Jobs are idempotent and overwrite only their own subdirectories.
"""
