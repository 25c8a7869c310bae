"""Readers for relational databases, document collections, raw files and Parquet extracts."""
