"""Holdfast: Spark jobs for the churn model lifecycle, from raw customer exports to drift alerts."""

__version__ = "0.1.0"
