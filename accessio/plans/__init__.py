"""Multi-step pipelines for loading, call processing, repair and matching."""
