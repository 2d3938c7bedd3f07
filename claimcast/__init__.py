"""Patent prosecution analytics and allowance models on Apache Spark."""

__version__ = "0.1.0"
