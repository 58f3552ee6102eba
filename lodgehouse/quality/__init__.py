"""Data tests, row expectations, profiles, load audits and reconciliation."""
