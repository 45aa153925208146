"""Rentloom turns messy rental listings into model-ready features and prices, on Apache Spark."""

__version__ = "0.1.0"
