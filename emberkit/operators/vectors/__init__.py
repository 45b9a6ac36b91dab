"""Vector search and clustering operators."""
