"""Queries that fit a model, save it, and apply the saved model."""
