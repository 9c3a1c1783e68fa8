"""Structured Streaming queries that deliver each new row to the jobs once."""
