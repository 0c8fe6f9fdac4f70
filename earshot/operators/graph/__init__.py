"""Build and cluster nearest-neighbour graphs of contexts.

Arcs are directed ``src, dst, similarity``. Edges are undirected ``src, dst, weight``, stored once with
``src < dst``.
"""
