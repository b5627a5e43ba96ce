"""Read-only statistics, audits and data tests."""
