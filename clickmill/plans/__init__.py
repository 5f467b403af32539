"""Batch jobs that compose operators and write tables, files and reports."""
