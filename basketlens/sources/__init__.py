"""Readers and writers: text files, databases, Parquet and CSV tables, and shared scratch space."""
