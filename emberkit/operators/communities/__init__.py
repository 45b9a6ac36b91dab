"""Community detection and influence propagation on graphs with vertex attributes.

Vertices are ``(network, vertex, attrs)`` rows, where ``attrs`` is null if missing or invalid, and
edges are ``(network, src, dst, weight)`` rows. The similarity of two vertices is
``1 / (2 - cosine)`` of their attributes, or 0 if either has no attributes.
"""
