"""Turn dirty tabular files into a validated star schema with Spark."""

__version__ = "0.1.0"
