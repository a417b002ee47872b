"""DataFrame operators of the retention engine."""
