"""Graph operators over ``(network, src, dst)`` rows; each network is an independent graph.

Terminology: *links* are raw rows, which may include duplicates, self-loops or null endpoints.
*Edges* are distinct undirected pairs, stored once with ``src < dst``. *Arcs* are distinct
directed pairs; an undirected graph has two for each edge.
"""
