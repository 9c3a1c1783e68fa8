"""Data sources and sinks: landing files, file formats and Parquet tables."""
