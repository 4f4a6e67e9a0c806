"""Readers and writers for the raw tables, landed chunk files, bronze series and CSV exports."""
