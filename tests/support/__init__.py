"""Shared test datasets, brute-force reference implementations and assertion helpers."""
