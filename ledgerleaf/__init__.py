"""Bank account statement generation and related jobs on Apache Spark."""

__version__ = "0.1.0"
