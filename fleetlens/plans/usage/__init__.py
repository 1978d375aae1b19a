"""Time series analysis of machine utilization."""
