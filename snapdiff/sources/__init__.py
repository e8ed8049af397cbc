"""Data sources and sinks: datasets, exported files, stored tables and scratch space."""
