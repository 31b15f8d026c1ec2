"""Road-traffic analytics, congestion models and live scoring on Apache Spark."""

__version__ = "0.1.0"
