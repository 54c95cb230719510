"""Pipelines that load CSV exports through bronze, silver and gold into the parent company's star schema."""
