"""Data quality checks and the quality gate that blocks failing data from reaching consumers."""
