"""Column expressions, and the NumPy helpers that Spark tasks call on one batch at a time."""
