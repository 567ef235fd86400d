"""Analyses of incident occurrence and reporting times."""
