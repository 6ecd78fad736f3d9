"""Clean, normalize and maintain specimen collections, or any wide table, on Spark."""

__version__ = "0.1.0"
