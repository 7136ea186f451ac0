"""Readers for the landed tables and for newline-delimited text files."""
