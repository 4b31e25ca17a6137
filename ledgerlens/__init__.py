"""Load, validate and analyse bank card data with PySpark."""

__version__ = "0.1.0"
