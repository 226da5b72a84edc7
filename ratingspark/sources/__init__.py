"""Readers for input tables and CSV feeds, and storage for job output."""
