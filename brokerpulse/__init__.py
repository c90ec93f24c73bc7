"""Sales performance analytics for an insurer's broker network, built on Apache Spark."""

__version__ = "0.1.0"
