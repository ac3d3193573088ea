"""Batch jobs, organized by domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and a source
location. The other modules implement the logic as DataFrame transformations.
"""
