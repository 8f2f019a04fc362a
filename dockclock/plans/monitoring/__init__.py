"""Data quality checks on the landed data, and rollups of operational metrics."""
