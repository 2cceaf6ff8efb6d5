"""Spark ML models that impute values that volunteers left out and help to plan their work."""
