"""Warehouse loads on Spark: snapshot sync of transactions and daily rollups of JSON metric files."""

__version__ = "0.1.0"
