"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that change or create tables also take ``output_dir`` and publish a new version there; their
input is never modified.
"""
