"""Readers and writers for input tables, text files, databases, stored tables and small documents."""
