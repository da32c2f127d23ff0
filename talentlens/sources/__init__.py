"""Readers that load tables, landed files, saved pages and databases into DataFrames."""
