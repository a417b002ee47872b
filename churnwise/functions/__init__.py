"""Column expressions: scoring, reasons, statistics and JSON record typing."""
