"""Data quality checks, and audits that locate and diagnose bad data."""
