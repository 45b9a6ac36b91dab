"""Forecasting price changes from similar historical windows."""
