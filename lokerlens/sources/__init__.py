"""Scans and sinks: postings and landing tables, CSV and JSON Lines files."""
