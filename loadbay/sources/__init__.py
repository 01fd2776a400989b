"""Readers and writers for input tables, stored tables, staging data, files and databases."""
