"""Pipelines that turn published source files into marts and alerts."""
