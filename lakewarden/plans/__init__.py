"""Batch jobs that compose operators and read and write lake tables."""
