"""Audit public expense ledgers with Spark."""

__version__ = "0.1.0"
