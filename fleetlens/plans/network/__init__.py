"""Throughput tests between machines."""
