"""Bronze layer: raw ledger records and member histories, stored as strings."""
