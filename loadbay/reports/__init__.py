"""Read-only reports on the source, the warehouse and the ingested metrics."""
