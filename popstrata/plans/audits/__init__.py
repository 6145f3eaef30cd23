"""Data quality audits, from raw API responses to published estimates."""
