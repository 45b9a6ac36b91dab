"""Column expressions and shared NumPy helpers for Arrow UDFs."""
