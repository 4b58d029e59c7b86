"""The analytical warehouse: staging, star schema, marts and metric views."""
