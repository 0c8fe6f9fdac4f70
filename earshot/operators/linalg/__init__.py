"""Distributed linear algebra: Spark partitions and shuffles the rows, NumPy multiplies blocks inside tasks."""
