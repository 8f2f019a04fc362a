"""Batch loads and repairs of the landed ERP tables and their lookup tables."""
