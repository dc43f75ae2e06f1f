"""Readers and writers: raw CSV folders, typed tables and the curated Parquet table."""
