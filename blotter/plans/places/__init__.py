"""Incident hotspot analysis."""
