"""Data sources and sinks: CSV exports, the landing folder, Parquet datasets and warehouse tables."""
