"""Whole jobs composed from the operators: ingestion, load, replay and dashboard refresh."""
