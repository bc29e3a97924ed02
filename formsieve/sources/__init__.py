"""Readers and writers for tables, bundles, delimited text, spreadsheets and shared scratch space."""
