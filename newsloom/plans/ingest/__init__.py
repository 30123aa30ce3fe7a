"""Queries on captures and raw messages."""
