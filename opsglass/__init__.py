"""Log, request, host-health and metric analytics for service reliability, built on PySpark."""

__version__ = "0.1.0"
