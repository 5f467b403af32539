"""Structured Streaming versions of the jobs whose input arrives late or incrementally."""
