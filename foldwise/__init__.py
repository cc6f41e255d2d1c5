"""Data preparation, classifier tuning, ensembling and batch scoring on Spark."""

__version__ = "0.1.0"
