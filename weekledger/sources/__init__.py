"""Readers for Parquet folders, relational databases, SQL dumps and raw messages."""
