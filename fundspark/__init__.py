"""Spark jobs for mutual fund prices, returns and database loads."""

__version__ = "0.1.0"
