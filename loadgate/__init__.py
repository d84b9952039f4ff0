"""Stage, validate and reconcile master data on Apache Spark before it is loaded."""

__version__ = "0.1.0"
