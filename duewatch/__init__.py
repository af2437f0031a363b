"""Late-delivery analytics and early warning for marketplace orders, on Apache Spark."""

__version__ = "0.1.0"
