"""Restartable multi-step jobs that persist their tables in a workspace."""
