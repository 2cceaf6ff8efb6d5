"""Apache Spark imports, models and reports for a heritage registry and a public map."""

__version__ = "0.1.0"
