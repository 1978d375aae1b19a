"""Batch jobs, organized by domain.

In each package, `jobs` contains the entry points, which take a SparkSession and a data directory.
The other modules are DataFrame transformations. `sql/` contains reference queries for the tests.
"""
