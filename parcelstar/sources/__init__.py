"""Readers and writers: the parquet feed, landed JSON Lines, staged CSV lines, the warehouse."""
