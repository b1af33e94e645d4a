"""Readers for the parquet tables and parsers for raw text-line tables."""
