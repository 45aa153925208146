"""Data preparation and pricing as ``pyspark.ml`` stages, composable with MLlib's in a Pipeline.

Pipelines containing these stages support standard save and load, both before and after fitting.
"""
