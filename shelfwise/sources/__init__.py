"""Readers for tables and delimited files, and storage for results."""
