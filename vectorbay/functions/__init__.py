"""Column-level helpers: ids, vectors and metrics, JSON payload functions."""
