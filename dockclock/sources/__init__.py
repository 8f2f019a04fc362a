"""Readers for tables, messages and files, and writers for job output tables."""
