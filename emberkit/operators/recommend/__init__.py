"""Recommending artists from play counts, and movies from a graph of ratings and credits."""
