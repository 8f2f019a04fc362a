"""Streaming jobs that process the order event log incrementally."""
