"""Enforcement-order analytics on Spark: stored regulator pages and registers to structured tables."""
