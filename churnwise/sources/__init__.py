"""Table scans, file sinks and model storage."""
