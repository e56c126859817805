"""Synthetic test data, a brute-force reference implementation, and comparison helpers."""
