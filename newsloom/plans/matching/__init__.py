"""Queries on headlines that corroborate each other."""
