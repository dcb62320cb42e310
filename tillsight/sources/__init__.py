"""Readers for the three till data shapes and the export-line parsers."""
