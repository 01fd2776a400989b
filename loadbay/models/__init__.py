"""Lightweight statistical models fitted with distributed aggregations."""
