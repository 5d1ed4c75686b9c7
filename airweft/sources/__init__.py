"""Readers for landing zone tables, and parsers for the API responses and CSV files they contain."""
