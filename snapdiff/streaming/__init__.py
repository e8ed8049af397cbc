"""Structured Streaming jobs that reconcile data incrementally as it arrives."""
