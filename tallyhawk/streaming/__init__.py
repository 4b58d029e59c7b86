"""Incremental table updates through streaming, polling and batch processing."""
