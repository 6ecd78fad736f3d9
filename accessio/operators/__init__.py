"""Reusable DataFrame transformations that work on any columns and keys."""
