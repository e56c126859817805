"""Structured Streaming operators and helpers to run them."""
