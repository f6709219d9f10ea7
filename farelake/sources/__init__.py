"""Schemas, readers, landing logic and lookup tables for the raw source data."""
