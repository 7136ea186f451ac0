"""Whole batch jobs over a folder that holds the landed tables as Parquet."""
