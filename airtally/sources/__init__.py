"""Readers and writers for input tables, raw feeds, stored tables and CSV reports."""
