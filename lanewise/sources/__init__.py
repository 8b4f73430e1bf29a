"""Readers for stored tables, CSV files and message streams."""
