"""Idempotent batch jobs that write topics and tables."""
