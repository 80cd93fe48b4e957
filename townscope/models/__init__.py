"""Statistical models over feature vectors, distributed with Spark and computed with NumPy."""
