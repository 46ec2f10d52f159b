"""Readers for CSV exports and bronze tables, and writers for results."""
