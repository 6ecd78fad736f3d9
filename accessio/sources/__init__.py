"""Readers and writers for input folders, staging files and the warehouse."""
