"""Readers for tables, topics and log directories, and helpers to replay a table as a stream."""
