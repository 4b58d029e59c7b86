"""Audit workflow: alert publication, auditor decisions and the audit queue."""
