"""Data profiling and consistency checks for the incident extracts."""
