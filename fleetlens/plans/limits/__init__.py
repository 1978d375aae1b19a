"""Service limits and their utilization per account."""
