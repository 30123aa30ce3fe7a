"""Queries that run a streaming job over the input and return its output table."""
