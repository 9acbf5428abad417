"""Bronze, silver and gold tables for shop orders, built with PySpark."""

__version__ = "0.1.0"
