"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames. ``jobs`` applies them to the tables in an input directory, and
``stages`` wraps five of them as the steps of a cleaning pipeline. Nothing else in the library
depends on this package.
"""
