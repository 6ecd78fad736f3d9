"""Structured Streaming jobs that consume deliveries or calls from an inbox."""
