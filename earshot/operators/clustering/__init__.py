"""Vector clustering and cluster quality metrics."""
