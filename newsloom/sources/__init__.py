"""Readers and writers: input tables, captures, message topics and the headline store."""
