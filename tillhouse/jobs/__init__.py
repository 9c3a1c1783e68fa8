"""Jobs that write to the lakehouse. Each is safe to retry after a failure."""
