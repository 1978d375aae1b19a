"""Monitoring samples and the metrics tables derived from them."""
