"""Analytics on registry contributors and their contributions."""
