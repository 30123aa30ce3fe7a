"""Queries that attribute posts and their engagement to headlines."""
