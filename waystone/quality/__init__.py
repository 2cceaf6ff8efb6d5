"""Data quality checks that validate the raw tables against the models' assumptions and suggest repairs."""
