"""Incremental versions of the drift and model-monitoring jobs."""
