"""Road accident and vehicle tracking analytics on Apache Spark."""

__version__ = "0.1.0"
