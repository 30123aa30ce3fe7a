"""Column expressions for text cleaning, term vectors, JSON, timestamps and scores."""
