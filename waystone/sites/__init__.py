"""Shrine and cross locations: records, map pins, duplicates and coverage gaps between the registry and OSM."""
