"""Text analysis queries on headlines and posts."""
