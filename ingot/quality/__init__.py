"""Data quality audits, reports for business review, and recommended repairs."""
