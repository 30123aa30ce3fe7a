"""Identify important news stories by corroborating headlines and scoring them by social engagement."""

__version__ = "0.1.0"
