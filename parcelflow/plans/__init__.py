"""Batch jobs.

Each job takes a SparkSession and the directory of the operational tables, and returns its result. Jobs that
write tables also take an ``output_dir``, which defaults to a temporary directory. ``sql`` provides reference
implementations in plain DuckDB SQL for the tests to compare against.
"""
