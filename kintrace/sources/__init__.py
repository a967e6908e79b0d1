"""Readers that load facility source tables into Spark using their declared schemas."""
