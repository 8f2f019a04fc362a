"""Streaming jobs that consume the ERP system's change feeds."""
