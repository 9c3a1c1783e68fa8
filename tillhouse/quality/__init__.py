"""Data quality checks for issues that would cause incorrect loads, merges or summaries."""
