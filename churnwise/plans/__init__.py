"""Runnable jobs: each takes ``(spark, base_dir)``, reads the tables and returns its result."""
