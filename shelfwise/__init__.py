"""Sales analytics and book recommendations on Apache Spark."""

__version__ = "0.1.0"
