"""Data I/O: declared schemas, published tables, scratch space and databases."""
