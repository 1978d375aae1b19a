"""Fleet telemetry, price and right-sizing analytics on Apache Spark."""

__version__ = "0.1.0"
