"""PII protection that keeps personal tax IDs out of published data."""
