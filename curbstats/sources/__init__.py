"""Readers for ticket files, ticket lines, census files and Parquet tables."""
