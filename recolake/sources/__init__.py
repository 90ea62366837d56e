"""Readers and writers for tables, text files, databases and saved models."""
