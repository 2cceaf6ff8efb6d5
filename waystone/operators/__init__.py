"""Domain-agnostic DataFrame operators: merges, spatial joins, graph algorithms and ranking."""
