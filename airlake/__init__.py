"""Particulate-sensor lakehouse on Spark.

Snapshots of a sensor feed are scanned, flattened into typed measurements, checked by five
quality rules, gated per run, loaded into a star schema and logged; dashboard figures are
computed from the star schema. Every step is a DataFrame job that handles any number of runs.
"""

__all__ = ["config", "schemas"]
