"""Batch jobs. Each takes a SparkSession and a source directory and returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``; see ``squadworth.sources.store.Outputs``.
"""
