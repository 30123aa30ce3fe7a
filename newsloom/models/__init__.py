"""Models that are fitted on headlines or posts, saved, and applied to new data."""
