"""Data profiling jobs for the input tables."""
