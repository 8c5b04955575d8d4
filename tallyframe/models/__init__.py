"""Models that are trained on Spark, saved to a directory, and used for batch inference."""
